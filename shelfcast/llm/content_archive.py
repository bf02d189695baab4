"""A content-addressed store for WARC records that deduplicates payloads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.warc import assemble_record, split_records
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import append_table

_COMPRESSION = "zstd"

# Records per salt bucket. The bucket size grows if more than _MAX_SKEWED_PAYLOADS payloads could need salting.
RECORDS_PER_SALT = 1000
_MAX_SKEWED_PAYLOADS = 100_000


@dataclass(frozen=True)
class ContentArchive:
    """An archive stored as two Parquet tables in ``folder``.

    ``payloads`` holds the payload bytes, keyed by SHA-256 ``digest``. ``headers`` holds each record's exact header
    bytes, with the digest and an independent checksum of its payload.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def create(cls, records: DataFrame, folder: str) -> "ContentArchive":
        """Write each ``record`` to a new archive. Duplicate records are preserved, and empty input is allowed."""
        archive = cls(records.sparkSession, folder)
        headers, payloads = _split_and_hash_records(records)
        headers.write.parquet(f"{folder}/headers", compression=_COMPRESSION)
        _deduplicate_payloads(payloads, archive.headers()).write.parquet(
            f"{folder}/payloads", compression=_COMPRESSION
        )
        return archive

    def add(self, records: DataFrame) -> None:
        """Append the records of another crawl, writing only the payloads that are not already in the archive.

        Payloads are written first, so an interrupted call never leaves a record without its payload. Concurrent calls
        are not supported.
        """
        headers, payloads = _split_and_hash_records(records)
        headers = materialize(headers, "headers")
        existing_digests = (
            headers.select("digest")
            .distinct()
            .join(hint_sort_merge(self.payloads()), "digest", "left_semi")
        )
        new_payloads = payloads.join(
            broadcast_if_small(materialize(existing_digests, "known")),
            "digest",
            "left_anti",
        )
        append_table(
            _deduplicate_payloads(new_payloads, headers),
            f"{self.folder}/payloads",
            _COMPRESSION,
        )
        append_table(headers, f"{self.folder}/headers", _COMPRESSION)

    def headers(self) -> DataFrame:
        return self.spark.read.schema(
            "digest string, checksum long, header binary"
        ).parquet(f"{self.folder}/headers")

    def payloads(self) -> DataFrame:
        return self.spark.read.schema("digest string, payload binary").parquet(
            f"{self.folder}/payloads"
        )

    def records(self) -> DataFrame:
        """Return every ``record`` byte for byte as it was stored.

        Each payload is verified against its digest and the record's checksum. A missing or corrupt payload fails
        the read.
        """
        is_valid = (_payload_digest() == F.col("digest")) & (
            F.crc32("payload") == F.col("checksum")
        )
        error_message = F.concat(
            F.lit(f"missing or damaged payload in {self.folder}: "), "digest"
        )
        record = F.when(
            is_valid, assemble_record(F.col("header"), F.col("payload"))
        ).otherwise(F.raise_error(error_message))
        return _join_payloads(self.headers(), self.payloads()).select(
            record.alias("record")
        )


def _join_payloads(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join headers to payloads, salting skewed digests such as the empty payload shared by all revisit records."""
    records_per_salt = max(RECORDS_PER_SALT, headers.count() // _MAX_SKEWED_PAYLOADS)
    salt_counts = headers.groupBy("digest").agg(
        F.ceil(F.count("*") / records_per_salt).alias("copies")
    )
    skewed_digests = F.broadcast(salt_counts.filter("copies > 1"))
    n_salts = F.coalesce("copies", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(skewed_digests, "digest", "left").select(
            *df.columns, salt.alias("copy")
        )

    salted_payloads = add_salt(payloads, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return add_salt(headers, F.pmod(F.xxhash64("header"), n_salts)).join(
        hint_sort_merge(salted_payloads), ["digest", "copy"], "left"
    )


def _split_and_hash_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into headers and payloads, both keyed by the payload digest."""
    parts = split_records(records).withColumn("digest", _payload_digest())
    return parts.select(
        "digest", F.crc32("payload").alias("checksum"), "header"
    ), parts.select("digest", "payload")


def _deduplicate_payloads(payloads: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicate payloads by digest. Only those referenced by multiple ``headers`` are shuffled, once per task."""
    duplicate_digests = broadcast_if_small(
        headers.groupBy("digest").count().filter("count > 1").select("digest")
    )
    deduplicated = (
        payloads.join(duplicate_digests, "digest")
        .groupBy("digest")
        .agg(F.first("payload").alias("payload"))
    )
    return payloads.join(duplicate_digests, "digest", "left_anti").unionByName(
        deduplicated
    )


def _payload_digest() -> Column:
    return F.sha2("payload", 256)
