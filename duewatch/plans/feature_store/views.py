"""Feature view definitions, their TTLs, and the feature services used for scoring."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.times import to_micros
from duewatch.sources.store import WRITE_ORDER, Table

HISTORY_KEY = ("customer_id", "feature_timestamp")
LIVE_VALUE = "live_value"


@dataclass(frozen=True)
class FeatureView:
    """A group of customer features that are computed together and valid for `ttl` after their timestamp.

    `fields` pairs each feature with its storage type, which is wide enough for any computed value.
    A view's row is always read as a unit: nulls are never filled from an older row.

    `streamed_apart` names a feature that a separate stream updates online, in the `LIVE_VALUE` struct column.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    ttl: timedelta
    streamed_apart: str | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fields)

    @property
    def history_schema(self) -> str:
        return ", ".join(
            [
                "customer_id string",
                "feature_timestamp timestamp",
                *map(" ".join, self.fields),
            ]
        )

    @property
    def history_table(self) -> Table:
        name = f"{self.name}_history"
        time_col = "feature_timestamp"
        return Table(
            name,
            key=HISTORY_KEY,
            time=time_col,
            weekly=True,
            sorted_by="customer_id",
            sorted_per_file=True,
        )

    @property
    def online_schema(self) -> str:
        live_type = dict(self.fields).get(self.streamed_apart)
        live_fields = (
            [f"{LIVE_VALUE} struct<time timestamp, value {live_type}>"]
            if live_type
            else []
        )
        time_fields = "feature_timestamp timestamp, run_end timestamp"
        return ", ".join(
            [
                "customer_id string",
                time_fields,
                *map(" ".join, self.fields),
                *live_fields,
            ]
        )

    @property
    def online_table(self) -> Table:
        """The table of each customer's latest row. Timestamp ties go to the last write, which allows corrections."""
        table = Table(
            f"{self.name}_online", key=("customer_id",), sorted_by="customer_id"
        )
        return (
            replace(table, resolve=self._newest_parts, view=self._with_live_value)
            if self.streamed_apart
            else table
        )

    def _newest_parts(self, df: DataFrame) -> DataFrame:
        """Resolve the latest row and live value independently, so their writers don't overwrite each other."""
        row_struct = F.struct("feature_timestamp", "run_end", *self.features)
        latest_row = F.max_by(row_struct, F.struct("feature_timestamp", WRITE_ORDER))
        latest_live = F.max_by(
            LIVE_VALUE, F.struct(F.col(LIVE_VALUE)["time"], WRITE_ORDER)
        )
        resolved = df.groupBy("customer_id").agg(
            latest_row.alias("row"), latest_live.alias(LIVE_VALUE)
        )
        return resolved.select("customer_id", "row.*", LIVE_VALUE)

    def _with_live_value(self, df: DataFrame) -> DataFrame:
        """Serve the live value unless the row has a newer, non-null value."""
        row_value = F.col(self.streamed_apart)
        live = F.col(LIVE_VALUE)
        served_value = F.when(
            row_value.isNull() | (live["time"] >= F.col("feature_timestamp")),
            live["value"],
        ).otherwise(row_value)
        return df.withColumn(self.streamed_apart, served_value).drop(LIVE_VALUE)

    def stored_columns(self) -> list[Column]:
        return [
            F.col(name).cast(stored_type).alias(name)
            for name, stored_type in self.fields
        ]

    def has_values(self) -> Column:
        """Match this view's rows in the shared history: those where any of its features is non-null."""
        return reduce(or_, [F.col(name).isNotNull() for name in self.features])

    def is_fresh(self, feature_time: Column, as_of: Column) -> Column:
        return (F.unix_micros(as_of) - F.unix_micros(feature_time)).between(
            0, to_micros(self.ttl)
        )


TRANSACTION_VIEW = FeatureView(
    "transaction_features",
    (
        ("discretionary_spend_7d", "decimal(25,2)"),
        ("atm_withdrawals_count_7d", "bigint"),
        ("lending_app_txn_count_7d", "bigint"),
        ("weighted_lending_risk_7d", "decimal(15,2)"),
        ("savings_balance_pct_change_7d", "decimal(25,2)"),
        ("failed_autodebits_count_7d", "bigint"),
        ("total_txn_count_7d", "bigint"),
        ("avg_txn_amount_7d", "decimal(15,2)"),
    ),
    ttl=timedelta(days=7),
    streamed_apart="savings_balance_pct_change_7d",
)
NIGHTLY_VIEW = FeatureView(
    "batch_features",
    (
        ("salary_delay_days", "int"),
        ("utility_payment_avg_delay_days", "decimal(5,1)"),
        ("discretionary_spend_trend", "decimal(25,2)"),
    ),
    ttl=timedelta(days=30),
)
VIEWS = (TRANSACTION_VIEW, NIGHTLY_VIEW)
ALL_FEATURES = TRANSACTION_VIEW.features + NIGHTLY_VIEW.features


@dataclass(frozen=True)
class FeatureService:
    """The features that one consumer reads, from any of the views."""

    features: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.features) - set(ALL_FEATURES):
            raise ValueError(f"No view has the features {sorted(unknown)}")

    @property
    def views(self) -> tuple[FeatureView, ...]:
        return tuple(view for view in VIEWS if self.features_of(view))

    @property
    def longest_ttl(self) -> timedelta:
        return max(view.ttl for view in self.views)

    def features_of(self, view: FeatureView) -> list[str]:
        return [name for name in view.features if name in self.features]

    def row_of(self, view: FeatureView, *extra_cols: str) -> Column:
        """Build a struct of the feature timestamp, the view's requested features and `extra_cols`."""
        return F.struct("feature_timestamp", *self.features_of(view), *extra_cols)

    def packed(self, view: FeatureView) -> Column:
        """Build the `row_of` struct from a table shared by all views, or null if the row doesn't belong to `view`."""
        return F.when(view.has_values(), self.row_of(view))

    def unpacked(self) -> list[Column]:
        """Flatten the struct column named after each view into `<view>_at` and the feature columns."""
        time_cols = [
            F.col(view.name)["feature_timestamp"].alias(f"{view.name}_at")
            for view in self.views
        ]
        return time_cols + [
            F.col(view.name)[name].alias(name)
            for view in self.views
            for name in self.features_of(view)
        ]


RISK_MODEL_SERVICE = FeatureService(ALL_FEATURES)
SCORING_SERVICE = FeatureService(
    (
        "discretionary_spend_7d",
        "atm_withdrawals_count_7d",
        "lending_app_txn_count_7d",
        "weighted_lending_risk_7d",
        "failed_autodebits_count_7d",
        "salary_delay_days",
        "utility_payment_avg_delay_days",
    )
)
