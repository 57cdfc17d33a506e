"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.corpus import SCHEMAS
from duewatch.llm.languages import DEFAULT_PROFILES
from duewatch.sources.tables import from_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc words verdict kept count size digest key kind new stream lane rank slot data site bucket".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of pseudo-words mixed with common English words at their typical frequencies."""
    rng = random.Random(str(seed))
    frequencies = DEFAULT_PROFILES[0].word_shares
    words = []
    for index in range(n_words):
        pseudo_word = "".join(
            rng.choice("bdgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = rng.choices(
            [*frequencies, pseudo_word],
            [*frequencies.values(), 1 - sum(frequencies.values())],
        )[0]
        words.append(
            word.title() if index % 12 == 0 else word + "." * (index % 12 == 11)
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns that expose name collisions in the operators."""
    return with_conflicting_columns(from_rows(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def query_corpus(data_dir: str, sql: str, **parameters: object) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql, params=parameters or None).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
