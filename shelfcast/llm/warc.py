"""Build, parse, read and write WARC 1.1 records (ISO 28500), stored in a binary ``record`` column."""

import re
import zlib
from collections.abc import Iterator
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import get_utf8_buffers
from shelfcast.llm.rows import join_summary, deduplicate_by_id
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import materialize

# A blank line terminates the WARC header and the HTTP header. The same four bytes terminate the record.
LINE_END = "\r\n"
SECTION_END = LINE_END * 2

MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_MAX_PARTITION_BYTES = 2**44


def build_page_records(
    pages: DataFrame,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC ``record`` per page (``page_id``, ``url``, ``html``), with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and its duplicates become revisit records with no payload. All other pages become responses,
    regardless of size. Null HTML gives an empty payload and a null URL becomes ``about:blank``. Line breaks, tabs and
    spaces in a URL are percent-encoded. Empty input produces no records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    duplicate_digests = (
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    joined = captures.join(
        broadcast_if_small(materialize(duplicate_digests, "repeated")), "digest", "left"
    )

    is_revisit = F.coalesce(F.col("response_id") != F.col("page_id"), F.lit(False))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": _byte_length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id("page_id"),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Refers-To": F.when(is_revisit, _format_record_id("response_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": _byte_length(http_header) + _byte_length(body),
    }
    return joined.select(
        assemble_record(
            F.concat(_build_header("WARC/1.1", fields), http_header), body
        ).alias("record")
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``build_page_records``. Return null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def split_records(records: DataFrame) -> DataFrame:
    """Split each record into its ``header`` (including the HTTP header, if any) and its ``payload``.

    ``assemble_record`` is the exact inverse. Null records are dropped.
    """
    text = F.col("record").cast("string")
    content_end = _byte_length("record") - len(SECTION_END)
    is_http = F.lower(extract_header_field(F.col("record"), "Content-Type")).startswith(
        "application/http"
    )
    header_text = F.call_function(
        "substring_index", text, F.lit(SECTION_END), F.when(is_http, 2).otherwise(1)
    )
    is_terminated = F.endswith("record", F.lit(SECTION_END.encode()))
    header_length = F.when(
        is_terminated,
        F.least(_byte_length(header_text) + len(SECTION_END), content_end),
    )
    with_header_length = records.filter(F.col("record").isNotNull()).select(
        "record",
        header_length.otherwise(
            F.raise_error("a WARC record must end with two line ends")
        ).alias("length"),
    )
    return with_header_length.select(
        F.substring("record", 1, F.col("length")).alias("header"),
        F.substring("record", F.col("length") + 1, content_end - F.col("length")).alias(
            "payload"
        ),
    )


def assemble_record(header: Column, payload: Column) -> Column:
    return F.concat(header, payload, F.lit(SECTION_END.encode()))


def extract_header_field(record: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    header = F.substring_index(record.cast("string"), SECTION_END, 1)
    return F.get(
        F.regexp_extract_all(
            header, F.lit(rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return the metadata of each record.

    The columns are ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload_bytes`` and
    ``payload_sha1``. The last two are computed from the payload itself. For a revisit they describe the payload of
    the referenced record, and are null if that record is not in ``records``.
    """
    header = F.col("header")
    metadata = split_records(records).select(
        extract_header_field(header, "WARC-Record-ID").alias("record_id"),
        extract_header_field(header, "WARC-Type").alias("record_type"),
        extract_header_field(header, "WARC-Target-URI").alias("target_uri"),
        extract_header_field(header, "WARC-Refers-To").alias("refers_to"),
        F.struct(
            _byte_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_sha1"),
        ).alias("content"),
    )
    metadata = materialize(metadata, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = metadata.filter(~is_revisit)
    targets = originals.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("content").alias("content")
    )
    revisits = join_summary(
        metadata.filter(is_revisit).drop("content"), targets, "refers_to", "left"
    )
    return originals.unionByName(revisits).select("*", "content.*").drop("content")


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write the records to a new directory as gzipped WARC files, using Spark's default part file names."""
    content = F.substring("record", 1, _byte_length("record") - len(SECTION_END)).cast(
        "string"
    )
    writer = records.filter(F.col("record").isNotNull()).select(content).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="gzip", lineSep=SECTION_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. Malformed files fail the task; empty ones are valid.

    The files are not splittable, because a payload can look like a record. Each file is streamed line by line through
    a single task, which holds only one batch of lines and one batch of records in memory regardless of file size.
    """
    has_gz_suffix = F.col("_metadata.file_name").endswith(".gz")
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    line = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("content")
    gz_lines = (
        spark.read.text(path, lineSep="\n").filter(has_gz_suffix).select(file_id, line)
    )
    other_lines = (
        _clone_session_without_splits(spark)
        .read.text(path, lineSep="\n")
        .filter(~has_gz_suffix)
        .select(file_id, line)
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            for records in batched(_parse_records(chunk for _, chunk in chunks), 100):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return gz_lines.union(other_lines).mapInArrow(parse_partition, "record binary")


def _clone_session_without_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that its scans use one task per file, even when they run in another session's plan."""
    session = spark.newSession()
    no_split_conf = dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
        _MAX_PARTITION_BYTES,
    )
    for name, value in (
        dict(spark.conf.getAll.items() - session.conf.getAll.items()) | no_split_conf
    ).items():
        session.conf.set(name, value)
    return session


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    """Yield ``(file_id, chunk)`` pairs, concatenating the ``content`` of consecutive rows from the same ``file``."""
    for batch in batches:
        data, offsets = get_utf8_buffers(batch["content"])
        runs = pc.run_end_encode(batch["file"])
        for file_id, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield file_id, data[offsets[start] : offsets[end]].tobytes()


def _parse_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Parse the records of one file, decompressing it if still gzipped. Chunks may end at any line boundary."""
    first_chunk = next(chunks)
    buffer = bytearray()
    terminator = SECTION_END.encode()
    all_chunks = chain([first_chunk], chunks)
    for chunk in (
        _decompress_chunks(all_chunks)
        if first_chunk.startswith(_GZIP_MAGIC)
        else all_chunks
    ):
        buffer += chunk
        while (size := _parse_record_size(buffer)) and size <= len(buffer):
            if not buffer.endswith(terminator, 0, size):
                raise _record_length_error(buffer)
            yield bytes(buffer[:size])
            del buffer[:size]
    if buffer:
        raise _record_length_error(buffer)


def _decompress_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress a multi-member gzip stream.

    Skips any zero padding after a member, as well as the line feed appended by line-based reading.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
    for chunk in chunks:
        while chunk := (chunk.lstrip(b"\0\n") if decompressor.eof else chunk):
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise ValueError("a gzipped WARC file is cut short")


def _parse_record_size(buffer: bytearray) -> int | None:
    """Return the size in bytes of the first record in ``buffer``, or None if its header is incomplete."""
    header_size = buffer.find(SECTION_END.encode())
    if header_size < 0 and b"WARC/".startswith(buffer[:5]):
        return None
    length_match = re.match(
        rb"(?is)WARC/.*?\r\nContent-Length:[ \t]*(\d+)", buffer[: max(header_size, 0)]
    )
    if not length_match:
        raise ValueError(f"not a WARC header: {bytes(buffer[:80])!r}")
    return header_size + int(length_match[1]) + 2 * len(SECTION_END)


def _record_length_error(buffer: bytearray) -> ValueError:
    return ValueError(
        f"a WARC record does not end where its header says: {bytes(buffer[:200])!r}"
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header to bytes, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(SECTION_END)
    ).cast("binary")


def _format_record_id(page_id_col: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id_col).cast("string"), F.lit(">"))


def _byte_length(content: Column | str) -> Column:
    return F.octet_length(content)
