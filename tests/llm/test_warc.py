"""WARC read/write tests using synthetic pages and archives, including a deliberately truncated archive."""

import gzip
import hashlib
import re
import zlib

import pytest

from duewatch.llm import sql
from duewatch.llm.corpus import SCHEMAS
from duewatch.llm.queries import warc_round_trip
from duewatch.llm.warc import (
    build_response_records,
    parse_archive,
    read_archives,
    resolve_revisits,
    write_archives,
)
from duewatch.sources.tables import from_rows
from tests.llm.support import query_corpus, with_conflicting_columns
from tests.support import assert_same_rows, day, collect_sorted_rows

EDGE_CASE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\n" * 10
PAGES = [
    *[
        (page_id, f"http://a.example/{page_id}", EDGE_CASE_PAYLOAD)
        for page_id in range(40, 9, -1)
    ],
    *[(page_id, None, "é" * 50) for page_id in (1, 2)],
    *[
        (page_id, "http://a.example/\r\nWARC-Type: revisit", "x" * 99)
        for page_id in (3, 4)
    ],
    (5, "", None),
    (6, "http://a.example/ü", ""),
]


def pages(spark, rows):
    return with_conflicting_columns(from_rows(spark, rows, SCHEMAS["pages"]))


def read_gzip_members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "rows",
    [[*PAGES, (7, "http://long.example", "long " * 4_000_000)], []],
    ids=["odd", "empty"],
)
def test_round_trip_matches_sql(spark, tmp_path, rows):
    for name, schema in SCHEMAS.items():
        from_rows(spark, rows if name == "pages" else [], schema).coalesce(
            1
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        warc_round_trip(spark, str(tmp_path)),
        query_corpus(str(tmp_path), sql.WARC_ROUND_TRIP),
    )


def test_each_record_is_a_gzip_member_with_valid_headers(spark, tmp_path):
    write_archives(
        build_response_records(pages(spark, PAGES), day(0)),
        f"{tmp_path}/out",
        records_per_file=3,
    )
    headers = {}
    for member in read_gzip_members(tmp_path / "out"):
        raw_header, _, block = member.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_header.decode()))
        assert raw_header.startswith(b"WARC/1.1\r\n") and int(
            fields["Content-Length"]
        ) == len(block)
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        headers[int(fields["Page-ID"])] = fields
    assert len({fields["WARC-Record-ID"] for fields in headers.values()}) == len(PAGES)
    assert headers[11]["WARC-Refers-To"] == headers[10]["WARC-Record-ID"]
    assert headers[11]["WARC-Refers-To-Target-URI"] == "http://a.example/10"


def test_compacting_two_crawls_preserves_payloads(spark, tmp_path):
    first_crawl = [*PAGES[:10], (None, None, "no id")]
    second_crawl = [*PAGES[10:], PAGES[12]]
    for index, rows in enumerate((first_crawl, second_crawl)):
        write_archives(
            build_response_records(pages(spark, rows), day(index)),
            f"{tmp_path}/crawl{index}",
        )
    write_archives(
        resolve_revisits(read_archives(spark, f"{tmp_path}/crawl*")),
        f"{tmp_path}/merged",
    )
    merged_df = resolve_revisits(read_archives(spark, f"{tmp_path}/merged"))
    expected_df = build_response_records(
        pages(spark, first_crawl + second_crawl), day(0)
    )
    assert collect_sorted_rows(
        merged_df, "page_id", "url", "payload"
    ) == collect_sorted_rows(expected_df, "page_id", "url", "payload")
    assert collect_sorted_rows(
        merged_df.filter("page_id >= 10 AND record_type = 'response'"), "page_id"
    ) == [(10,)]
    assert set(collect_sorted_rows(merged_df.filter("page_id > 10"), "refers_to")) == {
        (10,)
    }


def test_reads_third_party_archives_and_rejects_truncated_records(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    orphan_revisit = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:GONE\r\n"
    )
    orphan_revisit += b"content-length: 3\r\n\r\n304\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo + orphan_revisit)
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(
        resolved_df, "record_type", "payload_digest", "payload", "refers_to"
    ) == [("revisit", "sha1:GONE", None, None)]
    with pytest.raises(ValueError, match="ends inside"):
        list(parse_archive(gzip.compress(orphan_revisit[:-6])))
