"""Job registry, grouped by subject. Each job takes a SparkSession and the input directory, and returns a DataFrame."""

from duewatch.plans.accounts import balances, payments, savings
from duewatch.plans.feature_store import health, materialization, retrieval, upkeep
from duewatch.plans.feature_store.history import import_offline_history
from duewatch.plans.features import backfills, nightly
from duewatch.plans.merchants import exposure, lookup, propagation
from duewatch.plans.models import missed_payments, recovery, segments
from duewatch.plans.outreach import cooldown, effects, planning, results
from duewatch.plans.scoring import evaluation, portfolio, scores, tiers
from duewatch.plans.signups import changes, history, outbox
from duewatch.plans.text import words
from duewatch.plans.transactions import audits, enrichment, messages, traffic
from duewatch.streaming import (
    features,
    final_vectors,
    ingest,
    monitoring,
    scoring,
    signups,
    text,
    workflows,
)

JOBS_BY_SUBJECT = {
    "Transactions": (
        messages.txn_decode,
        messages.txn_rejects,
        messages.txn_encode_messages,
        enrichment.txn_enrich_and_classify,
        enrichment.txn_collapse_same_ms,
        audits.source_table_counts,
        audits.txn_integrity_audit,
        audits.topic_table_reconciliation,
        traffic.txn_lateness_profile,
        traffic.approx_active_customers,
        traffic.approx_busiest_keys,
    ),
    "Merchants": (
        lookup.merchant_lookup_seed,
        lookup.merchant_lookup_upsert,
        exposure.merchant_code_exposure,
        exposure.lookup_change_impact,
        propagation.merchant_risk_propagation,
    ),
    "Features": (
        backfills.features_as_of,
        backfills.rolling_features_backfill,
        backfills.feature_timeline,
        backfills.daily_feature_snapshots,
        backfills.stored_feature_audit,
        backfills.late_txn_feature_repair,
        nightly.nightly_batch_features,
        nightly.nightly_features_backfill,
    ),
    "Accounts": (
        balances.customer_accounts,
        balances.account_running_balance,
        savings.savings_balance_change,
        payments.salary_arrival_delay,
        payments.failed_autodebit_recovery,
    ),
    "Feature store": (
        import_offline_history,
        materialization.materialize_incremental,
        materialization.nightly_refresh,
        materialization.feature_key_value_export,
        retrieval.online_feature_lookup,
        retrieval.feature_service_vectors,
        retrieval.point_in_time_features,
        retrieval.labelled_feature_history,
        upkeep.feature_history_compaction,
        upkeep.feature_store_rebuild,
        health.feature_freshness,
        health.approx_feature_quantiles,
        health.feature_drift,
    ),
    "Scoring": (
        scores.score_customers,
        scores.risk_scores_from_transactions,
        scores.score_history_with_factors,
        tiers.daily_tier_counts,
        tiers.tier_episodes,
        tiers.tier_migration_matrix,
        tiers.tier_forecast,
        portfolio.risk_by_region_and_product,
        portfolio.score_factor_summary,
        portfolio.customer_risk_profile,
        evaluation.score_backtest,
        evaluation.score_calibration,
        evaluation.calibrated_scores,
    ),
    "Outreach": (
        planning.intervention_triggers,
        planning.outreach_worklist,
        planning.missed_interventions,
        cooldown.intervention_cooldown,
        results.intervention_outcomes,
        results.intervention_before_after,
        effects.early_warning_lead_time,
        effects.outreach_vs_uncontacted,
    ),
    "Models": (
        missed_payments.missed_payment_model,
        missed_payments.model_top_factors,
        missed_payments.refit_score_weights,
        recovery.intervention_outcome_model,
        recovery.intervention_uplift,
        segments.customer_behaviour_segments,
    ),
    "Sign-ups": (
        changes.cdc_changelog_rows,
        changes.cdc_current_customers,
        history.cdc_customer_history,
        history.cdc_gap_audit,
        history.cdc_window_counts_backfill,
        history.linked_customer_records,
        outbox.outbox_events_from_changes,
        outbox.outbox_replay_customers,
        outbox.cdc_outbox_reconciliation,
    ),
    "Text": (words.word_count,),
    "Streams": (
        features.stream_feature_engineering,
        features.stream_feature_history,
        features.stream_savings_feature,
        final_vectors.stream_final_vectors,
        scoring.stream_risk_alerts,
        scoring.stream_model_scoring,
        monitoring.risk_monitoring_end_to_end,
        ingest.stream_txn_ingest,
        ingest.stream_enrich_live_lookup,
        ingest.stream_account_balances,
        signups.stream_cdc_window_counts,
        signups.stream_customers_per_minute,
        signups.stream_cdc_customer_table,
        signups.stream_outbox_routing,
        text.stream_word_count,
    ),
    "Workflows": (
        workflows.live_store_serving,
        workflows.shared_feature_history,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
