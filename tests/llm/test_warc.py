"""Tests for WARC round trips, third-party archives, column pruning and filter pushdown."""

import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from riskloom.llm import queries
from riskloom.llm.page_archive import archive_pages, list_archived_pages
from riskloom.llm.warc_records import encode_record, read_records
from riskloom.llm.warc_source import WarcReader, base32_sha1, read_warc, write_warc
from riskloom.sources.tables import create_local_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

# Synthetic records with a folded header, nonstandard casing and a payload that looks like a record.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: two\r\n\tlines\r\nContent-Length: 2\r\n"
    b"\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 35\r\n"
    b"\r\nHTTP/1.0 404 No\r\nA: b\r\n\r\nWARC/1.0\r\n\r\n\r\n",
]


def make_reader(directory: Path, schema: str, min_partitions: int = 1) -> WarcReader:
    return WarcReader(str(directory), StructType.fromDDL(schema), min_partitions)


def read_all(reader: WarcReader) -> list[tuple]:
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, min_bytes
):
    long_html = generate_text(1, 200_000)
    edge_case_html = "\r\n\r\nWARC/1.1\r\n\r\n😀\x00"
    htmls = [
        (5, long_html),
        (2, long_html),
        (None, long_html),
        (3, edge_case_html),
        (3, edge_case_html),
        (4, edge_case_html),
        (6, None),
    ]
    pages = [
        (n, f"http://a.example/{n}", html) for n, html in [*htmls, (7, ""), (None, "x")]
    ]
    pages += [(8, None, "é"), (9, "http://a.example/\r\nWARC-Type: revisit", "é")]
    pages_df = create_local_df(spark, pages, "page_id bigint, url string, html string")
    archive_uri = f"file://{tmp_path}/with space"
    archive_pages(
        with_conflicting_columns(pages_df, "payload", "original"),
        archive_uri,
        min_bytes,
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            n for n, _, other_html in pages if n and (other_html or "") == (html or "")
        ]
        is_revisit = (
            page_id != (original_id := min(matching_ids, default=None))
            and len(payload) >= min_bytes
        )
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append((page_id, len(payload), base32_sha1(payload), *record_fields))
    archived_df = list_archived_pages(spark, archive_uri).drop("target_uri")
    assert sorted(collect_sorted_rows(archived_df), key=str) == sorted(
        expected, key=str
    )

    records = read_warc(spark, archive_uri).collect()
    payloads = {row.record_id: row.payload for row in records}
    for row in records:
        assert (
            row.payload_digest
            == f"sha1:{base32_sha1(payloads[row.refers_to or row.record_id])}"
        )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*")
    )
    assert decompressed.count(long_html.encode()) == 1


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "gzip per record", "gzip of the whole"],
)
def test_reads_third_party_archives(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "empty.warc.gz").touch()
    reader = make_reader(
        tmp_path, "record_type string, note string, http_status int, payload binary"
    )
    expected = [
        ("warcinfo", "two lines", None, b"hi"),
        ("response", None, 404, b"WARC/1.0\r\n"),
    ]
    assert read_all(reader) == expected
    assert read_all(make_reader(tmp_path, "content_length bigint")) == [(2,), (35,)]


@pytest.mark.parametrize("compress", [True, False])
def test_header_only_read_skips_content_blocks(compress):
    class CountingBytesIO(io.BytesIO):
        handed_out = 0

        def read(self, size=-1):
            self.handed_out += len(data := super().read(size))
            return data

    block = random.Random(0).randbytes(100_000)
    file = CountingBytesIO(
        encode_record({"WARC-Type": "resource"}, block, compress) * 10
    )
    assert [record.block_bytes for record in read_records(file)] == [len(block)] * 10
    assert file.handed_out < len(block) / 2


def test_header_filters_are_pushed_down_without_affecting_downstream_filters(
    spark, tmp_path
):
    # The request's block is deliberately corrupted, so a read that decodes it fails.
    random_block = random.Random(0).randbytes(50_000)
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "request", "Rank": "9"}, random_block, True)
    )
    corrupt_record[-100] ^= 1
    headers = [{"WARC-Type": "resource", "Rank": str(n)} for n in range(5)] + [
        {"WARC-Type": "x"}
    ]
    valid_records = b"".join(encode_record(header, b"ok", True) for header in headers)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_records)
    schema = "record_type string, rank bigint, payload binary"
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_all(make_reader(tmp_path, schema))

    condition = "record_type LIKE 'res%' AND rank NOT IN (1, 2) AND length(payload) = 2"
    filtered_df = read_warc(spark, str(tmp_path), condition, schema).select("rank")
    assert collect_sorted_rows(filtered_df.filter("rank = 0").union(filtered_df)) == [
        (0,),
        (0,),
        (3,),
        (4,),
    ]


def test_pushed_filters_treat_missing_headers_as_sql_nulls(tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    note_column = ("note",)
    payload_filter = datasource.IsNull(("payload",))
    cases = [
        (datasource.Not(datasource.EqualTo(note_column, "x")), ["warcinfo"]),
        (datasource.IsNull(note_column), ["response"]),
        (datasource.StringContains(note_column, "three"), []),
    ]
    for header_filter, expected_types in cases:
        reader = make_reader(tmp_path, "record_type string, note string")
        assert list(reader.pushFilters([header_filter, payload_filter])) == [
            payload_filter
        ]
        assert [record_type for record_type, _ in read_all(reader)] == expected_types


@pytest.mark.parametrize("compress", [True, False])
def test_truncated_file_raises_even_on_header_only_read(tmp_path, compress):
    record = encode_record(
        {"WARC-Type": "resource"}, random.Random(0).randbytes(9000), compress
    )
    (tmp_path / "cut.warc").write_bytes(record + record[:-50])
    with pytest.raises(ValueError, match="cut.warc is damaged"):
        read_all(make_reader(tmp_path, "record_type string"))


def test_files_roll_over_and_task_retry_writes_no_duplicates(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost.")

    df = spark.range(25_000, numPartitions=1).selectExpr(
        "id AS rank", "binary('x') AS payload"
    )
    write_warc(
        df.mapInArrow(fail_once, df.schema), str(tmp_path), False, file_bytes=100_000
    )
    reader = make_reader(tmp_path, "rank bigint", min_partitions=4)
    assert sorted(read_all(reader)) == [(rank,) for rank in range(25_000)]
    assert 4 <= len(reader.partitions()) < len(list(tmp_path.glob("*.warc")))


def test_every_generated_page_is_archived(spark, sample_tables):
    pages = queries.read_table(spark, sample_tables, "pages").collect()
    archived_df = queries.archived_pages(spark, sample_tables)
    expected = sorted(
        (page.page_id, base32_sha1(page.html.encode()), page.url) for page in pages
    )
    assert (
        collect_sorted_rows(
            archived_df.select("page_id", "payload_digest", "target_uri")
        )
        == expected
    )
