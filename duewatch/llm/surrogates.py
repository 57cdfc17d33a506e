"""Pseudonymize PII with synthetic values of the same kind, so that text reads naturally without identifying anyone.

Each entity maps to one surrogate across the corpus, regardless of formatting, and no two entities share a surrogate.
Surrogates are derived by HMAC with a secret key, so they can't be recomputed by guessing the original. Only built-in
Spark expressions are used. The key is embedded in their query plans, so protect plans and event logs like the key.
"""

from __future__ import annotations

import hashlib
import hmac
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.evaluation import with_value
from duewatch.llm import entities
from duewatch.llm.corpus import stage_to_scratch
from duewatch.llm.entities import (
    ALL_GIVEN_NAMES,
    GIVEN_NAMES,
    PII_KINDS,
    NAME_KIND,
    SEPARATORS,
    PiiKind,
)
from duewatch.operators.joins import skew_join
from duewatch.operators.sizing import ensure_parallelism
from duewatch.operators.unions import union_all

SECRET_KEY_CONF = "spark.duewatch.surrogateSecret"
INSECURE_DEFAULT_KEY = "for trials only"
MAX_ATTEMPTS = 64

log = logging.getLogger(__name__)


def get_secret_key(spark: SparkSession) -> bytes:
    """Return the key set in `SECRET_KEY_CONF`, or a publicly known default that allows dictionary attacks."""
    key = spark.conf.get(SECRET_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates are drawn with a public key. Don't publish them.",
            SECRET_KEY_CONF,
        )
    return (key or INSECURE_DEFAULT_KEY).encode()


def replace_personal_data(docs: DataFrame, secret_key: bytes) -> DataFrame:
    """Replace the PII in each row's `text` with surrogates, and add the mention count as `n_replaced`.

    Detects email and IP addresses, phone, card, account and social security numbers, secrets, and names that follow
    a title or start with a known given name. If a text mentions "Anna Keller", "Keller" alone is also replaced in it.
    Null, empty and PII-free texts are unchanged. Only the text is read, without truncation, so null ids and duplicate
    rows need no special handling. Other columns pass through, except that an existing `n_replaced` is overwritten.
    Empty input gives an empty result.
    """
    mentions = stage_to_scratch(
        find_mentions(ensure_parallelism(docs.select("text"))), "mentions"
    )
    surrogates = assign_surrogates(
        mentions.select("kind", "entity").distinct(), secret_key
    )
    formatted = skew_join(mentions, surrogates, ["kind", "entity"]).select(
        "text_digest",
        F.struct("index", F.concat("label", _format_surrogate()).alias("text")).alias(
            "replacement"
        ),
    )
    replacements_by_text = formatted.groupBy("text_digest").agg(
        F.sort_array(F.collect_list("replacement"))["text"].alias("new")
    )

    keyed_docs = docs.select(
        F.struct("*").alias("doc"), _digest(F.col("text")).alias("text_digest")
    )
    joined = skew_join(
        keyed_docs,
        stage_to_scratch(replacements_by_text, "replacements"),
        ["text_digest"],
        "left",
    )
    text = F.col("doc.text")
    replacements = F.col("new")
    segments = F.zip_with(
        F.split(text, _mention_pattern(text)),
        replacements,
        lambda prefix, value: F.concat_ws("", prefix, value),
    )
    pseudonymized_text = F.when(replacements.isNull(), text).otherwise(
        F.array_join(segments, "")
    )
    columns = {
        name: F.col("doc")[name]
        for name in docs.columns
        if name.lower() != "n_replaced"
    }
    columns |= {
        "text": pseudonymized_text,
        "n_replaced": F.zeroifnull(F.array_size(replacements)).cast("long"),
    }
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return the PII mentions in each distinct text.

    The output has `text_digest`, `index`, `kind`, `label` (a prefix that is not replaced), `value` and `entity`.
    """
    text = F.col("text")
    # Use an outer explode so the optimizer doesn't infer a filter that evaluates the regex a second time.
    matches = docs.select(
        _digest(text).alias("text_digest"),
        F.posexplode_outer(F.regexp_extract_all(text, _mention_pattern(text), 0)).alias(
            "index", "mention"
        ),
    )
    mention, value = F.col("mention"), F.col("value")
    kind = F.coalesce(
        *[
            F.when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
            for kind in PII_KINDS
        ],
        F.lit(NAME_KIND.name),
    )
    return (
        matches.dropna(subset="mention")
        .distinct()
        .withColumn("kind", kind)
        .withColumn(
            "label",
            _dispatch_by_kind(
                lambda kind: F.regexp_extract(mention, f"^(?:{kind.label})", 0)
            ),
        )
        .withColumn("value", F.substr(mention, F.length("label") + 1))
        .withColumn(
            "entity",
            F.lower(
                F.when(_is_grouped(), F.translate(value, SEPARATORS, "")).otherwise(
                    value
                )
            ),
        )
        .drop("mention")
    )


def assign_surrogates(distinct_entities: DataFrame, secret_key: bytes) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `entity`) pair.

    A candidate is generated for each entity. If it collides with a real entity, an assigned surrogate, or the
    candidate of an entity that sorts earlier, the entity is retried. Given names are instead permuted within their
    script and gender, because a large corpus contains all of them.
    """
    distinct_entities = stage_to_scratch(distinct_entities, "entities")
    is_name = F.col("kind") == NAME_KIND.name
    is_given_name = is_name & F.col("entity").isin(ALL_GIVEN_NAMES)
    assigned = [
        distinct_entities.filter(is_given_name).withColumn(
            "surrogate", _build_given_name_map(secret_key)[F.col("entity")]
        )
    ]
    real_values = distinct_entities.withColumnRenamed("entity", "surrogate")
    pending = distinct_entities.filter(~is_given_name)
    for attempt in range(MAX_ATTEMPTS):
        if pending.isEmpty():
            return union_all(*assigned)
        candidates = pending.withColumn(
            "surrogate", _generate_candidate(secret_key, attempt)
        )
        by_surrogate = union_all(
            candidates, real_values, *[df.drop("entity") for df in assigned]
        ).groupBy("kind", "surrogate")
        is_reserved = F.bool_or(
            F.isnull("entity") | (is_name & F.col("surrogate").isin(ALL_GIVEN_NAMES))
        )
        accepted = by_surrogate.agg(
            F.when(~is_reserved, F.min("entity")).alias("entity")
        ).dropna(subset="entity")
        assigned.append(stage_to_scratch(accepted, "surrogates"))
        pending = stage_to_scratch(
            pending.join(assigned[-1], ["kind", "entity"], "left_anti"), "entities"
        )
    raise RuntimeError(
        f"Some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in PII_KINDS]
    )


def _is_grouped() -> Column:
    return F.col("kind").isin([kind.name for kind in PII_KINDS if kind.is_grouped])


def _mention_pattern(text: Column) -> Column:
    """Build a regex that matches all identifiers and each word of the full names found in `text`."""
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(entities.FULL_NAME_PATTERN), 0), " "
    )
    words = F.array_except(
        F.regexp_extract_all(full_names, F.lit(entities.NAME_WORD_PATTERN), 0),
        F.lit(entities.TITLES),
    )
    case_variants = F.flatten(
        F.transform(words, lambda word: F.array(word, F.upper(word)))
    )
    alternation = F.concat_ws(
        "|", F.lit([kind.pattern for kind in entities.IDENTIFIER_KINDS]), case_variants
    )
    return F.concat(
        F.lit(f"{entities.STARTS_WORD}(?:"),
        alternation,
        F.lit(f"){entities.ENDS_WORD}"),
    )


def _generate_candidate(secret_key: bytes, attempt: int) -> Column:
    message = F.concat_ws("\0", "kind", "entity", F.lit(str(attempt))).cast("binary")
    padded_key = hashlib.sha256(secret_key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    hmac_digest = F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )
    return with_value(
        hmac_digest,
        lambda seed: _dispatch_by_kind(
            lambda kind: kind.generate(F.col("entity"), seed, attempt)
        ),
    )


def _build_given_name_map(secret_key: bytes) -> Column:
    """Map each given name to the next name of the same script and gender in HMAC order, wrapping around."""
    name_map = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(secret_key, name.encode(), "sha256")
        )
        name_map.update(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return F.map_from_arrays(F.lit(list(name_map)), F.lit(list(name_map.values())))


def _format_surrogate() -> Column:
    """Format `surrogate` to match the separators and capitalization of the `value` it replaces."""
    value = F.col("value")
    is_uppercase = value.rlike(r"\p{Lu}") & ~value.rlike(r"\p{Ll}")

    def apply_format(surrogate_chars: Column) -> Column:
        def format_char(original_char: Column, index: Column) -> Column:
            stripped_prefix = F.translate(F.substring(value, 1, index), SEPARATORS, "")
            new_char = F.get(
                surrogate_chars,
                F.when(_is_grouped(), F.length(stripped_prefix)).otherwise(index),
            )
            is_separator = _is_grouped() & F.lit(SEPARATORS).contains(original_char)
            return (
                F.when(is_separator, original_char)
                .when(original_char.rlike(r"\p{Lu}"), F.upper(new_char))
                .otherwise(new_char)
            )

        extra_chars = F.slice(
            surrogate_chars, F.length("entity") + 1, F.size(surrogate_chars)
        )
        return F.concat_ws(
            "", F.transform(F.split(value, ""), format_char), extra_chars
        )

    characters = F.split(
        F.when(is_uppercase, F.upper("surrogate")).otherwise(F.col("surrogate")), ""
    )
    return with_value(characters, apply_format)
