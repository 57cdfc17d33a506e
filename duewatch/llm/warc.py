"""Read and write web archives (WARC 1.1), deduplicating payloads with revisit records.

Only record headers are shuffled by payload digest. All archive I/O goes through Spark, so any file system that Spark
supports can be used, and executor loss leaves no partial files.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duewatch.llm.corpus import empty_if_null, stage_to_scratch
from duewatch.operators.joins import skew_join
from duewatch.sources.folders import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTML_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
BLANK_LINE = b"\r\n\r\n"
BATCH_BYTES = 8 << 20

# Maps each string column of a record to its WARC header field. Page-ID is an extension field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
}
RECORD_SCHEMA = pa.schema(
    [
        *[(name, pa.string()) for name in HEADER_FIELDS],
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)


def build_response_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build a response record for each page, with its UTF-8 encoded HTML as the payload.

    A null `html` becomes an empty payload; a null `url` or `page_id` omits that header field. Other columns are
    ignored. Record IDs are derived from the content, so they are stable across reruns and duplicate rows produce
    duplicate records.
    """
    payload = empty_if_null("html").cast("binary")
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages.select(
        F.lit("response").alias("record_type"),
        F.lit(date).alias("date"),
        # Percent-encode line breaks in the URL to prevent header injection.
        F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ).alias("url"),
        F.col("page_id").cast("long"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"),
        F.lit(HTML_RESPONSE_HEAD).alias("http_head"),
        payload.alias("payload"),
    )
    return records.withColumn(
        "record_id", _record_id("date", "url", "page_id", "payload_digest")
    )


def write_archives(
    responses: DataFrame,
    path: str,
    min_bytes: int = 100,
    records_per_file: int = 10_000,
) -> None:
    """Write records as `.warc.gz` files in a new directory, one gzip member per record.

    Payloads of at least `min_bytes` are deduplicated: the first record by page ID, date and record ID remains a
    response, and the rest become revisit records with a new ID, length and references. Exact duplicates of the first
    record also remain responses. Empty input produces an empty archive.

    To compact existing archives, pass `resolve_revisits(read_archives(...))`. A revisit whose original is not in the
    input has a null payload and remains a revisit.
    """
    capture = F.struct("page_id", "date", "record_id", "url").alias("capture")
    dedup_candidates = responses.where(F.length("payload") >= min_bytes)
    headers = stage_to_scratch(
        dedup_candidates.select("payload_digest", capture), "warc-headers"
    )
    originals = headers.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("copies")
    )
    matched = skew_join(
        headers, originals.where(F.col("copies") > 1), ["payload_digest"]
    )
    duplicates = matched.where(
        F.col("capture.record_id") != F.col("original.record_id")
    )
    revisits = stage_to_scratch(
        duplicates.select("capture.record_id", "original").distinct(), "warc-revisits"
    )

    records = skew_join(
        responses.select(*RECORD_SCHEMA.names), revisits, ["record_id"], "left"
    )
    members = records.select(_serialize_record().alias("record")).mapInArrow(
        _gzip_members, "member binary"
    )
    lines = members.select(F.col("member").cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    output_dir = Folder(responses.sparkSession, path)
    for name in output_dir.names("part-*.txt"):
        output_dir.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from a directory's `.warc` and `.warc.gz` files. Each must be under 2 GB.

    Returns the `HEADER_FIELDS` columns plus `http_head` and `payload` (null for revisits). Missing header fields are
    null, other record types are skipped, and a corrupt archive raises an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    records = files.select("content").mapInArrow(
        _parse_archive_batches, from_arrow_schema(RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, fill_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `fill_columns` from the first response with the same payload digest.

    `refers_to` is set to that response's page ID. Responses and unmatched revisits pass through unchanged, with a
    null `refers_to`.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    responses = records.where(~is_revisit)
    revisit_digests = stage_to_scratch(
        revisits.select("payload_digest").distinct(), "revisited-digests"
    )
    first_response = F.min_by(
        F.struct("page_id", *fill_columns), F.struct("page_id", "date", "record_id")
    )
    matching_responses = skew_join(
        responses, revisit_digests, ["payload_digest"], "left_semi"
    )
    originals = matching_responses.groupBy("payload_digest").agg(
        first_response.alias("refers_to")
    )
    joined = skew_join(
        revisits.drop("refers_to"), originals, ["payload_digest"], "left"
    )
    fill_exprs = {
        name: F.coalesce(F.col("refers_to")[name], name) for name in fill_columns
    }
    resolved = joined.withColumns(
        {**fill_exprs, "refers_to": F.col("refers_to.page_id")}
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of one archive as dicts matching `RECORD_SCHEMA`."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while (header := _read_header(stream)) is not None:
        length = int(header["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(
                f"The archive ends inside record {header.get('warc-record-id')}"
            )
        record = {
            name: header.get(field.lower()) for name, field in HEADER_FIELDS.items()
        }
        if record["record_type"] in ("response", "revisit"):
            http_head, _, payload = block.partition(BLANK_LINE)
            yield record | {
                "http_head": http_head,
                "payload": payload if record["record_type"] == "response" else None,
            }


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's header fields keyed by lowercase name, or None at the end of the archive."""
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record but found {version[:40]!r}")
    header, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            header[name] = f"{header[name]} {line.strip()}".strip()
        else:
            field, _, value = line.partition(":")
            header[name := field.lower()] = value.strip()
    return header


def _parse_archive_batches(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content in (content for batch in files for content in batch["content"]):
        for record in parse_archive(content.as_py()):
            rows.append(record)
            buffered_bytes += len(record["http_head"]) + len(record["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_id(*columns: Column | str) -> Column:
    """Build a name-based (version 3) UUID from `columns`, formatted as a URN."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record() -> Column:
    """Serialize a record to WARC bytes. Records with an `original` or a null payload are written as revisits."""
    original = F.col("original")
    is_revisit = original.isNotNull()
    payload = F.when(is_revisit, F.lit(b"")).otherwise(
        F.coalesce("payload", F.lit(b""))
    )
    block = F.concat("http_head", F.lit(BLANK_LINE), payload)
    fields = {field: F.col(name) for name, field in HEADER_FIELDS.items()} | {
        "WARC-Type": F.when(is_revisit | F.isnull("payload"), "revisit").otherwise(
            "response"
        ),
        "WARC-Record-ID": F.when(
            is_revisit, _record_id("record_id", "original")
        ).otherwise(F.col("record_id")),
        "WARC-Profile": F.when(is_revisit | F.isnull("payload"), REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    lines = [
        F.concat(F.lit(f"{field}: "), value.cast("string"))
        for field, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(BLANK_LINE), block, F.lit(BLANK_LINE))


def _gzip_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip the trailing zero byte, which Spark's text writer restores as the line separator.

    A gzip member ends with its uncompressed size, whose most significant byte is zero below 16 MiB. Larger records
    get an empty member appended so that they also end in a zero byte.
    """
    for batch in batches:
        members = (
            gzip.compress(record.as_py(), compresslevel=3, mtime=0)
            for record in batch["record"]
        )
        zero_terminated = (
            member + gzip.compress(b"", mtime=0) if member[-1] else member
            for member in members
        )
        yield pa.record_batch(
            {
                "member": pa.array(
                    [member[:-1] for member in zero_terminated], pa.binary()
                )
            }
        )
