"""End-to-end risk monitoring stream: features, nightly refresh, scores and interventions in one store.

A customer is scored whenever their features change: at a transaction, at its expiry, or at midnight. These are event
times, so the same log produces the same scores and interventions regardless of micro-batch boundaries. A late
transaction corrects subsequent scores, but interventions are never retracted.

All writes for a micro-batch are committed atomically. A restart therefore never leaves a score without its
features, a tier escalation without its intervention, or any duplicates.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.numbers import floor_div
from duewatch.functions.scoring import (
    DEFAULT_RULE,
    Scorer,
    is_tier_escalation,
    with_scores,
)
from duewatch.functions.times import (
    DAY,
    WEEK,
    build_daily_grids,
    from_millis,
    instant,
    to_micros,
    to_millis,
)
from duewatch.operators.hot_keys import key_hash
from duewatch.operators.joins import filter_by_keys, skew_join
from duewatch.operators.latest import latest_per_key
from duewatch.operators.lineage import cached
from duewatch.operators.scan import lag_struct
from duewatch.operators.unions import union_all
from duewatch.plans.feature_store.history import (
    NIGHTLY,
    STORED,
    STREAM,
    import_offline_rows,
    with_feature_timestamp,
    write_history,
)
from duewatch.plans.feature_store.materialization import materialize, to_online_rows
from duewatch.plans.feature_store.retrieval import forward_fill_features
from duewatch.plans.feature_store.views import (
    NIGHTLY_VIEW,
    TRANSACTION_VIEW,
    VIEWS,
    FeatureService,
    FeatureView,
)
from duewatch.plans.features.nightly import compute_nightly_features
from duewatch.plans.outreach.cooldown import apply_cooldown
from duewatch.plans.outreach.planning import (
    RAISED_INTERVENTIONS,
    filter_delivered_interventions,
    build_intervention_records,
)
from duewatch.plans.scoring.scores import explain_scores, build_feature_service
from duewatch.plans.scoring.tiers import tiered
from duewatch.sources.store import WRITE_ORDER, Snapshot, Table, Transaction
from duewatch.sources.tables import conform_to_schema, empty_table
from duewatch.streaming.features import (
    batch_contributions,
    changed_vectors,
    load_lookup_snapshot,
)
from duewatch.streaming.ledger import Ledger, rows_since
from duewatch.streaming.runner import Run, StreamJob
from duewatch.streaming.scoring import with_initial_tier

COMPLETED_NIGHTS_PROPERTY = "risk_monitoring.nights"

RESULT_SCHEMA = """
    customer_id string, score_timestamp timestamp, risk_probability double, credit_score int, risk_tier string,
    previous_tier string, top_factors string, model_version string,
    intervention_id string, triggered_at timestamp, channel string"""

SCORE_KEY = ("customer_id", "score_timestamp")
LEDGER = Table("monitoring_contributions", time="timestamp_ms", sorted_by="customer_id")
SCORE_LOG = Table(
    "monitoring_scores",
    key=SCORE_KEY,
    time="score_timestamp",
    weekly=True,
    sorted_by="customer_id",
)
CUSTOMER_RISK_STATE = Table(
    "monitoring_standings", key=("customer_id",), sorted_by="customer_id"
)


class RiskMonitor:
    """Micro-batch handler that updates features, scores and interventions from transaction messages."""

    def __init__(
        self, job: StreamJob, lookup: DataFrame, scorer: Scorer, cooldown: timedelta
    ) -> None:
        self.job = job
        self.lookup = lookup
        self.scorer = scorer
        self.cooldown = cooldown

    def __call__(self, tx: Transaction, batch: DataFrame) -> DataFrame:
        with batch_contributions(tx, batch, self.lookup) as added:
            epoch_day = floor_div(F.col("timestamp_ms"), to_millis(DAY))
            first_ms, batch_days = added.agg(
                F.min_by("timestamp_ms", "log_offset"), F.collect_set(epoch_day)
            ).first()
            if not batch_days:
                return added
            # Late transactions trigger corrections anyway, so expiries need no watermark delay.
            ledger = Ledger(tx, LEDGER, added, delay_ms=0)
            now = from_millis(ledger.clock.now)
            if not tx.has(CUSTOMER_RISK_STATE):
                self._take_over(tx, from_millis(first_ms), now)
            with changed_vectors(ledger, added, closing=True) as vectors:
                changed_keys = [
                    _publish(
                        tx,
                        TRANSACTION_VIEW,
                        with_feature_timestamp(vectors),
                        STREAM,
                        now,
                    )
                ]
        if nightly_features := self._due_nights(tx, batch_days):
            changed_keys.append(
                _publish(tx, NIGHTLY_VIEW, union_all(*nightly_features), NIGHTLY, now)
            )

        start_ms = F.min(F.unix_millis("feature_timestamp")).alias("start_ms")
        with cached(
            union_all(*changed_keys).groupBy("customer_id").agg(start_ms), now=True
        ) as starts:
            with cached(
                tx.lookup(CUSTOMER_RISK_STATE, starts.select("customer_id")), now=True
            ) as risk_state:
                return self._raise_interventions(
                    tx, self._rescore(tx, starts, risk_state), risk_state
                )

    def _take_over(self, tx: Transaction, as_of: datetime, now: datetime) -> None:
        """Bootstrap features, tiers and contacts from the legacy system as of the log's first transaction."""

        def filter_as_of(rows: DataFrame, time_column: str) -> DataFrame:
            return rows.filter(F.col(time_column) <= instant(as_of))

        import_offline_rows(
            tx,
            filter_as_of(
                self.job.table("customer_features_offline"), "feature_timestamp"
            ),
        )
        for view in VIEWS:
            materialize(tx, view, now)
        scores = filter_as_of(tiered(self.job.table("risk_scores")), "score_timestamp")
        tiers = latest_per_key(scores, ["customer_id"], ["score_timestamp"]).select(
            "customer_id", "risk_tier"
        )
        contacts = filter_as_of(
            filter_delivered_interventions(self.job.table("interventions")),
            "triggered_at",
        )
        last_contacts = contacts.groupBy("customer_id").agg(
            F.max("triggered_at").alias("last_contact_at")
        )
        tx.replace(
            CUSTOMER_RISK_STATE, tiers.join(last_contacts, "customer_id", "full")
        )

    def _due_nights(self, tx: Transaction, batch_days: list[int]) -> list[DataFrame]:
        """Compute nightly features for the unprocessed days in `batch_days`, the epoch days with transactions.

        Gaps between days are filled in unless they exceed the feature TTL, so a message with a bad timestamp
        adds a single night rather than years of backfill.
        """
        completed_days = {
            day
            for first, last in tx.properties.get(COMPLETED_NIGHTS_PROPERTY, [])
            for day in range(first, last + 1)
        }
        periods = [
            grid.epoch_days
            for grid in build_daily_grids(
                [*completed_days, *batch_days], NIGHTLY_VIEW.ttl
            )
        ]
        tx.properties[COMPLETED_NIGHTS_PROPERTY] = [
            [period[0], period[-1]] for period in periods
        ]
        tables = self.job.table("bank_customers"), self.job.table("bank_transactions")
        pending_grids = build_daily_grids(
            {day for period in periods for day in period} - completed_days
        )
        return [
            compute_nightly_features(*tables, grid.first, grid.last)
            for grid in pending_grids
        ]

    def _rescore(
        self, tx: Transaction, starts: DataFrame, risk_state: DataFrame
    ) -> DataFrame:
        """Rescore each customer's feature history from `start_ms` onward and upsert each score with its previous tier.

        A single ordered pass forward-fills the features, scores them and lags the tier. Each customer's initial
        tier is supplied as a row with a null timestamp, which sorts first.
        """
        service = build_feature_service(self.scorer)
        initial_tier = F.col("opening_tier")
        logged_scores = (
            rows_since(tx, SCORE_LOG, starts)
            if tx.has(SCORE_LOG)
            else empty_table(tx.spark, RESULT_SCHEMA)
        )
        initial_tiers = with_initial_tier(
            starts,
            logged_scores.withColumnRenamed("score_timestamp", "timestamp_ms"),
            risk_state,
        )
        versions = union_all(
            *[
                _read_history_versions(tx, view, service, starts)
                for view in service.views
            ]
        )
        timeline = union_all(
            _deduplicate_versions(versions, service), initial_tiers.drop("start_ms")
        )

        def score_features(features: DataFrame) -> DataFrame:
            scores = with_scores(
                features.filter(F.col("is_due") | initial_tier.isNotNull()), self.scorer
            )
            return scores.withColumn("risk_tier", F.coalesce(initial_tier, "risk_tier"))

        lag_columns = {"before": lag_struct("risk_tier")}
        scored = forward_fill_features(
            timeline,
            "score_timestamp",
            service,
            score_features,
            lag_columns,
            guide=versions,
        ).filter("is_due")
        explained_scores = explain_scores(
            scored, self.scorer, F.col("before.risk_tier").alias("previous_tier")
        )
        with cached(explained_scores, now=True):
            return tx.upsert(SCORE_LOG, explained_scores)

    def _raise_interventions(
        self, tx: Transaction, scores: DataFrame, risk_state: DataFrame
    ) -> DataFrame:
        """Raise an intervention for each tier escalation more than `cooldown` after the customer's last contact."""
        last_contact = F.col("last_contact_at")
        min_gap_micros = to_micros(self.cooldown) + 1
        escalations = scores.filter(is_tier_escalation()).withColumn(
            "time", F.unix_micros("score_timestamp")
        )
        eligible = skew_join(
            escalations, risk_state.drop("risk_tier"), ["customer_id"], "left"
        ).filter(
            last_contact.isNull()
            | (F.col("time") >= F.unix_micros(last_contact) + min_gap_micros)
        )
        triggers = escalations.join(
            apply_cooldown(eligible.select("customer_id", "time"), min_gap_micros),
            ["customer_id", "time"],
        )
        with cached(
            triggers.drop("top_factors", "factor_contributions"), now=True
        ) as triggers:
            customers = filter_by_keys(
                self.job.table("bank_customers"), triggers.select("customer_id")
            )
            interventions = tx.upsert(
                RAISED_INTERVENTIONS, build_intervention_records(triggers, customers)
            )

        contacts = interventions.select(
            "customer_id", F.col("triggered_at").alias("last_contact_at")
        )
        events = union_all(
            scores.select(*SCORE_KEY, "risk_tier"),
            risk_state.drop("risk_tier"),
            contacts,
        )
        latest_tier = F.max_by("risk_tier", "score_timestamp").alias("risk_tier")
        updated_state = events.groupBy("customer_id").agg(
            latest_tier, F.max(last_contact).alias("last_contact_at")
        )
        tx.upsert(CUSTOMER_RISK_STATE, updated_state.dropna(subset="risk_tier"))
        return interventions


def _read_history_versions(
    store: Snapshot, view: FeatureView, service: FeatureService, starts: DataFrame
) -> DataFrame:
    """Read every stored version of the view's rows that can affect a score at or after the customer's `start_ms`."""
    is_due = (F.unix_millis("feature_timestamp") >= F.col("start_ms")) & (
        F.col("writer") != STORED
    )
    version = F.struct(
        WRITE_ORDER,
        is_due.alias("is_due"),
        "feature_timestamp",
        *service.features_of(view),
    )
    rows = rows_since(store, view.history_table, starts, view.ttl, Snapshot.versions)
    return rows.select(
        "customer_id",
        F.col("feature_timestamp").alias("score_timestamp"),
        version.alias(view.name),
    )


def _deduplicate_versions(versions: DataFrame, service: FeatureService) -> DataFrame:
    """Return one row per customer and timestamp, with the most recently written version of each view.

    Each key has few versions, so partial aggregation before the shuffle would only add a sort. The key hash speeds
    up the sort after the shuffle.
    """
    view_names = [view.name for view in service.views]
    grouped = versions.repartition(*SCORE_KEY).groupBy(key_hash(SCORE_KEY), *SCORE_KEY)
    is_due = F.greatest(F.lit(False), *[F.col(name)["is_due"] for name in view_names])
    return grouped.agg(*[F.max(name).alias(name) for name in view_names]).select(
        *SCORE_KEY, is_due.alias("is_due"), *view_names
    )


def _publish(
    tx: Transaction, view: FeatureView, rows: DataFrame, writer: str, now: datetime
) -> DataFrame:
    """Write rows to a view's history and online tables, and return their keys."""
    # Cache the rows because a sorted write reads its input twice.
    with cached(rows, now=True):
        stored = write_history(tx, view, rows, writer)
    tx.upsert(view.online_table, to_online_rows(view, stored, now))
    return stored.select("customer_id", "feature_timestamp")


def get_current_risk(store: Snapshot) -> DataFrame:
    """Return each monitored customer's latest score, joined with the latest intervention raised by the monitor."""
    scores = latest_per_key(store.read(SCORE_LOG), ["customer_id"], ["score_timestamp"])
    interventions = store.read(RAISED_INTERVENTIONS).select(
        "customer_id", "intervention_id", "triggered_at", "channel"
    )
    return scores.join(
        latest_per_key(interventions, ["customer_id"], ["triggered_at"]),
        "customer_id",
        "left",
    )


def risk_monitoring_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = Run(),
    lookup: str | None = None,
    scorer: Scorer = DEFAULT_RULE,
    cooldown: timedelta = WEEK,
) -> DataFrame:
    """Write streaming and nightly features to one store, rescore affected customers, log scores and raise interventions.

    Each intervention has the timestamp of the escalation that triggered it, so consumers can skip stale ones from a backlog.
    """
    job = StreamJob(spark, data_dir, "risk_monitoring", run)
    job.each_batch(
        job.source("txn_messages"),
        RiskMonitor(job, load_lookup_snapshot(job, lookup), scorer, cooldown),
    )
    store = job.store.snapshot()
    return (
        conform_to_schema(get_current_risk(store), RESULT_SCHEMA)
        if store.has(SCORE_LOG)
        else empty_table(spark, RESULT_SCHEMA)
    )
