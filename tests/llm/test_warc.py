"""Tests for WARC I/O and the content archive. All pages and records, including corrupt ones, are synthetic."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.llm import warc
from shelfcast.llm.content_archive import RECORDS_PER_SALT, ContentArchive
from tests.builders import table, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE = "é" * 500
SMALL = "x" * 999
HUGE = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 30_000
ROWS = [
    (1, "http://a.example/é", LARGE),
    (1, "http://a.example/é", LARGE),
    (2, "http://a.example/\r\n\r\nWARC-Type: forged", LARGE),
    (3, None, LARGE),
    (4, "http://b.example/", SMALL),
    (5, "http://b.example/", SMALL),
    (6, "", None),
    (-7, "http://c.example/", ""),
    (8, "http://c.example/", HUGE),
    (None, "http://d.example/", LARGE),
]


def make_external_record(content_type: bytes, block: bytes) -> bytes:
    header = b"WARC/1.0\r\nX-Note: \xff\r\ncontent-type:%s\r\ncontent-length:  %d" % (
        content_type,
        len(block),
    )
    return b"%s\r\n\r\n%s\r\n\r\n" % (header, block)


EXTERNAL_RECORDS = [
    make_external_record(b"application/warc-fields", b""),
    make_external_record(b"image/png", b"\x89\x00\xfe\r\n\r\n\xc3"),
    *[
        make_external_record(
            b"application/http", b"HTTP/1.0 200 OK\r\n\r\n\x89\x00\xfe\r\n\r\n\xc3"
        )
    ]
    * 2,
    make_external_record(b"application/http", b"HTTP/1.0 cut short"),
]


def make_records_df(spark, records):
    return spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))


def collect_record_bytes(records):
    return sorted(bytes(row.record) for row in records.collect())


@pytest.fixture(scope="module")
def records(spark):
    return collect_record_bytes(
        warc.build_page_records(
            with_conflicting_columns(table(spark, ROWS, PAGES_SCHEMA))
        )
    )


@pytest.fixture(scope="module")
def archive(spark, records, tmp_path_factory):
    return ContentArchive.create(
        make_records_df(spark, [*records, *EXTERNAL_RECORDS, None]),
        str(tmp_path_factory.mktemp("archive")),
    )


def test_page_record_matches_expected_bytes(records):
    http_response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 0\r\n\r\n"
    header_lines = [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:-7>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: http://c.example/",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256().hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http_response)}",
    ]
    assert (
        "\r\n".join(header_lines).encode() + b"\r\n\r\n" + http_response + b"\r\n\r\n"
        in records
    )


def test_archive_round_trips_records_and_deduplicates_payloads(archive, records):
    assert collect_record_bytes(archive.records()) == sorted(records + EXTERNAL_RECORDS)
    payloads = [
        b"",
        b"\x89\x00\xfe\r\n\r\n\xc3",
        *map(str.encode, (LARGE, SMALL, HUGE)),
    ]
    assert collect_sorted_tuples(archive.payloads()) == sorted(
        (hashlib.sha256(payload).hexdigest(), payload) for payload in payloads
    )


@pytest.mark.parametrize("limit", [0, 10_000])
def test_incremental_crawl_adds_only_new_payloads(
    spark, archive, records, tmp_path, limit_broadcasts, limit
):
    limit_broadcasts(limit)
    first_crawl = [*records[:4], EXTERNAL_RECORDS[0]]
    second_crawl = [*records[2:], *EXTERNAL_RECORDS]
    incremental_archive = ContentArchive.create(
        make_records_df(spark, first_crawl), str(tmp_path)
    )
    incremental_archive.add(make_records_df(spark, [*second_crawl, None]))
    incremental_archive.add(make_records_df(spark, []))
    assert collect_record_bytes(incremental_archive.records()) == sorted(
        first_crawl + second_crawl
    )
    assert collect_sorted_tuples(
        incremental_archive.payloads()
    ) == collect_sorted_tuples(archive.payloads())


def test_large_duplicates_are_revisits_resolved_to_max_id_payload(archive):
    id_columns = {name: warc.parse_page_id(name) for name in ("record_id", "refers_to")}
    metadata_df = (
        warc.describe_records(archive.records())
        .withColumns(id_columns)
        .dropna(subset="record_id")
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS if page_id}
    assert collect_sorted_tuples(metadata_df.drop("target_uri")) == [
        (
            page_id,
            *(("revisit", 3) if page_id in (1, 2) else ("response", None)),
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        for page_id, payload in sorted(payloads.items())
    ]


@pytest.mark.parametrize(
    "damage", [lambda df: df.withColumn("payload", F.lit(b"?")), lambda df: df.limit(1)]
)
def test_reading_corrupt_archive_raises(spark, archive, tmp_path, damage):
    archive.headers().write.parquet(str(tmp_path / "headers"))
    damage(archive.payloads()).write.parquet(str(tmp_path / "payloads"))
    with pytest.raises(PySparkException, match="missing or damaged payload"):
        ContentArchive(spark, str(tmp_path)).records().collect()


def test_warc_files_round_trip_as_concatenated_records(spark, records, tmp_path):
    warc.write_warc_files(
        make_records_df(spark, records + EXTERNAL_RECORDS).coalesce(1),
        str(tmp_path / "files"),
    )
    (part_file,) = (tmp_path / "files").glob("part-*")
    assert gzip.decompress(part_file.read_bytes()) == b"".join(
        records + EXTERNAL_RECORDS
    )
    assert collect_record_bytes(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    ) == sorted(records + EXTERNAL_RECORDS)


def test_records_with_skewed_payload_are_rebuilt_across_partitions(
    spark, tmp_path, many_tasks
):
    blocks = [
        b"HTTP/1.0 404 No. %d\r\n\r\ngone" % n for n in range(20 * RECORDS_PER_SALT)
    ]
    input_records = [
        *(make_external_record(b"application/http", block) for block in blocks),
        *EXTERNAL_RECORDS,
    ]
    rebuilt_df = ContentArchive.create(
        make_records_df(spark, input_records), str(tmp_path)
    ).records()
    assert collect_record_bytes(rebuilt_df) == sorted(input_records)
    partition_counts_df = rebuilt_df.groupBy(F.spark_partition_id()).agg(
        F.count("record").alias("records")
    )
    assert (
        max(row.records for row in partition_counts_df.collect())
        < len(input_records) / 3
    )


def test_gzip_files_are_streamed_alongside_plain_and_misnamed_files(
    spark, records, tmp_path
):
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "foreign.warc.gz").write_bytes(
        gzip.compress(b"".join(EXTERNAL_RECORDS))
    )
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "misnamed.warc").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    session = spark.newSession()
    max_binary_file_bytes = 1000
    session.conf.set("spark.sql.sources.binaryFile.maxLength", max_binary_file_bytes)
    assert (tmp_path / "members.warc.gz").stat().st_size > max_binary_file_bytes
    for partition_bytes in (100, 2**30):
        session.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
        session.conf.set("spark.sql.files.minPartitionNum", 1)
        assert collect_record_bytes(
            warc.read_warc_files(session, str(tmp_path))
        ) == sorted(records + 3 * EXTERNAL_RECORDS)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_files_are_streamed_without_splitting_regardless_of_extension(
    spark, records, tmp_path, pack
):
    input_records = [
        *records,
        *EXTERNAL_RECORDS,
        make_external_record(b"image/png", random.Random(1).randbytes(50_000)),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(pack, input_records)))
    (tmp_path / "empty.warc").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    assert collect_record_bytes(warc.read_warc_files(session, str(tmp_path))) == sorted(
        input_records
    )
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "10000"


def test_plain_files_are_read_in_parallel(spark, tmp_path):
    for index, record in enumerate(EXTERNAL_RECORDS):
        (tmp_path / f"{index}.warc").write_bytes(record)
    partition_ids_df = warc.read_warc_files(spark, str(tmp_path)).select(
        F.spark_partition_id()
    )
    assert partition_ids_df.distinct().count() == len(EXTERNAL_RECORDS)


def test_truncated_misnamed_gzip_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS))[:-8])
    with pytest.raises(PySparkException, match="file is cut short"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("name", "pack"),
    [("a.warc.gz", gzip.compress), ("a.warc", gzip.compress), ("a.warc", bytes)],
)
def test_record_can_span_multiple_arrow_batches(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(b"".join(EXTERNAL_RECORDS)))
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert collect_record_bytes(warc.read_warc_files(session, str(tmp_path))) == sorted(
        EXTERNAL_RECORDS
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (EXTERNAL_RECORDS[1][:-6], "does not end where"),
        (EXTERNAL_RECORDS[1][:-6] + EXTERNAL_RECORDS[2], "does not end where"),
        (b"<html>\n", "not a WARC header"),
    ],
)
def test_corrupt_stream_raises(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PySparkException, match=complaint):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_truncated_file_or_record_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_RECORDS[1][:-6])
    with pytest.raises(PySparkException, match="does not end where"):
        warc.read_warc_files(spark, str(tmp_path)).collect()
    with pytest.raises(PySparkException, match="must end with"):
        warc.split_records(make_records_df(spark, [EXTERNAL_RECORDS[1][:-6]])).collect()


def test_empty_input_creates_empty_archive(spark, tmp_path):
    archive = ContentArchive.create(
        warc.build_page_records(table(spark, [], PAGES_SCHEMA)), str(tmp_path)
    )
    assert warc.describe_records(archive.records()).count() == 0
