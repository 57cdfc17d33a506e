"""Detect licenses by the digest of their normalized text.

Following the SPDX matching guidelines, normalization removes differences in case, punctuation, comment markers, line
breaks, list numbering, copyright lines and spelling. The result is hashed and joined to the digests of known license
templates. Any other difference, even one added word, prevents a match. Texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.corpus import stage_to_scratch
from duewatch.llm.license_texts import iter_built_in_wordings
from duewatch.operators.joins import skew_join
from duewatch.operators.sizing import ensure_parallelism
from duewatch.sources.tables import from_rows

# Spelling variants mapped to their canonical form, with spaces removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilfull": "wilful",
    "willful": "wilful",
}

_INDENT_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
COPYRIGHT_LINE_PATTERN = rf"(?md)^{_INDENT_PATTERN}(?:copyright:? *(?:\(c\)|[©\d\[<{{])|\(c\) *\d{{4}}|©).*(?:\n{_INDENT_PATTERN}all rights reserved\W?$)?"
LIST_NUMBER_PATTERN = (
    rf"(?md)^{_INDENT_PATTERN}\(?(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)][ \t]"
)


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license templates as `license`, `terms` and `text`. Add your own rows with a union."""
    return from_rows(
        spark,
        list(iter_built_in_wordings()),
        "license string, terms string, text string",
    )


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return `doc_id`, all detected `licenses`, the primary `license`, its `terms` and `whole_text` per input row.

    `whole_text` is true if the entire document matches that license. A license embedded in a longer document matches
    when each of its paragraphs appears as a complete paragraph or line. The primary license is chosen by full-document
    match, then longest text, then name. Texts are never truncated. Unmatched rows, including those with a null or empty
    text or a null id, have an empty `licenses` array and a null `license`. Rows with the same id share their results,
    other columns are ignored, and empty input returns an empty result.
    """
    digest_matches = skew_join(
        _compute_document_digests(ensure_parallelism(docs.select("doc_id", "text"))),
        _compute_license_digests(known_licenses),
        ["digest"],
    )
    candidates = digest_matches.groupBy("doc_id", "wording").agg(
        F.bool_or("whole_wording").alias("in_one_piece"),
        F.bool_or(F.col("whole_wording") & F.col("whole")).alias("whole_text"),
        F.size(F.collect_set("digest")).alias("paragraphs"),
    )
    complete_matches = candidates.filter(
        F.col("in_one_piece") | (F.col("paragraphs") == F.col("wording.paragraphs"))
    )
    rank = F.struct(
        ~F.col("whole_text"),
        -F.col("wording.length"),
        "wording.license",
        "wording.terms",
    )
    detected_licenses = complete_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("wording.license")).alias("licenses"),
        F.min_by(
            F.struct("wording.license", "wording.terms", "whole_text"), rank
        ).alias("main"),
    )
    return skew_join(
        docs.select("doc_id"),
        stage_to_scratch(detected_licenses, "licenses"),
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        F.coalesce("licenses", F.array()).alias("licenses"),
        "main.license",
        "main.terms",
        F.coalesce("main.whole_text", F.lit(False)).alias("whole_text"),
    )


def _compute_license_digests(known_licenses: DataFrame) -> DataFrame:
    """Compute a `digest` for the full text and for each paragraph of every license template (`wording`)."""
    templates = known_licenses.select(
        "license", "terms", _normalize_license_text(F.col("text")).alias("letters")
    ).distinct()
    normalized_text = F.col("letters")
    paragraph_digests = F.array_distinct(
        F.transform(_pieces(normalized_text, r"\n\n+"), _digest)
    )
    template_metadata = F.struct(
        "license",
        "terms",
        F.xxhash64(normalized_text).alias("id"),
        F.length(normalized_text).alias("length"),
        F.size(paragraph_digests).alias("paragraphs"),
    )
    full_text_digest = _digest(F.replace(normalized_text, F.lit("\n")))
    digests = templates.select(
        template_metadata.alias("wording"),
        full_text_digest.alias("whole_wording"),
        F.explode(F.array_union(F.array(full_text_digest), paragraph_digests)).alias(
            "digest"
        ),
    )
    return stage_to_scratch(
        digests.withColumn("whole_wording", F.col("whole_wording") == F.col("digest")),
        "license-digests",
    )


def _compute_document_digests(docs: DataFrame) -> DataFrame:
    """Compute a `digest` for each document's full text (flagged as `whole`) and for each paragraph and line."""
    normalized_text = F.col("letters")
    full_text = F.array_remove(F.array(F.replace(normalized_text, F.lit("\n"))), "")
    segments = F.array_distinct(
        F.concat(
            full_text,
            _pieces(normalized_text, r"\n\n+"),
            F.array_remove(F.split(normalized_text, "\n"), ""),
        )
    )
    normalized_docs = docs.select(
        "doc_id", _normalize_license_text(F.col("text")).alias("letters")
    )
    exploded = normalized_docs.select("doc_id", F.posexplode(segments))
    return exploded.select(
        "doc_id",
        (F.col("pos") == 0).alias("whole"),
        _digest(F.col("col")).alias("digest"),
    )


def _normalize_license_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list numbering, and keep only letters, digits and line breaks."""
    cleaned = F.replace(F.replace(F.lower(text), F.lit("\r")), F.lit("&"), F.lit("and"))
    return F.regexp_replace(
        F.regexp_replace(
            cleaned, f"{COPYRIGHT_LINE_PATTERN}|{LIST_NUMBER_PATTERN}", ""
        ),
        r"[^\p{L}\p{N}\n]+",
        "",
    )


def _pieces(letters: Column, separator: str) -> Column:
    return F.array_remove(
        F.transform(
            F.split(letters, separator), lambda segment: F.replace(segment, F.lit("\n"))
        ),
        "",
    )


def _digest(letters: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        letters = F.replace(letters, F.lit(variant), F.lit(canonical))
    # Make the digest non-nullable so joins do not infer an IsNotNull filter that would recompute it.
    return F.coalesce(F.sha2(letters, 256), F.lit(""))
