"""Queries that apply the corpus operators to a directory of tables, each stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingInputError
from shelfcast.llm import (
    chat,
    decontamination,
    divergence,
    embedding_duplicates,
    infilling,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    token_counts,
    warc,
)
from shelfcast.llm.bin_packing import PackingLimits
from shelfcast.llm.byte_network import ByteNetwork
from shelfcast.llm.content_archive import ContentArchive
from shelfcast.llm.positional_index import PositionalIndex
from shelfcast.llm.surface_quality import compute_surface_scores
from shelfcast.llm.token_ids import TokenEncoder
from shelfcast.llm.vocabulary import read_vocabulary
from shelfcast.sources import files
from shelfcast.sources.scratch import create_temp_dir

# Standard mix: sources get these weights round-robin and share a budget of 150% of all words, capped at two epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2

# Plain text has loss on every token and can be split anywhere, unless the leading piece would be only a few tokens.
DOCUMENT_LIMITS = PackingLimits(tokens=1024, segments=64, loss_tokens=1024, max_gap=3)
DOCUMENT_END_ID = 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. One fifth are held out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = quality.score_documents(docs, train_quality_network(docs, data_dir))
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = standard_mix(docs, get_mix_scores(docs, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(
        docs, near_duplicates.SimilaritySettings(shingle_words=2)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and matched item count, both exact and allowing one inserted word."""
    report = build_benchmark_report(
        read_corpus_table(spark, data_dir, "documents"), data_dir, slop=1
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and return the metadata of the records read back from the archive."""
    records = warc.build_page_records(read_corpus_table(spark, data_dir, "pages"))
    archive = ContentArchive.create(records, create_temp_dir(spark, "archive"))
    return warc.describe_records(archive.records()).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a subword and a word-level model. One seventh are held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    scores = language_model.score_documents(docs, read_vocabulary(tokenizer), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as training text with loss spans, dropping any that is a prefix of a longer one."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity of 0.95."""
    return embedding_duplicates.cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the subword tokens in each document."""
    return token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), read_vocabulary(tokenizer)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. Base columns cover exact phrases; ``labels`` adds template matches."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first_word").alias("first_word"),
        F.array_max("places.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary divergence between same-language sources and each source's ten most distinctive terms."""
    return divergence.audit_sources(read_corpus_table(spark, data_dir, "documents"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the training and restored texts."""
    fim_docs = infilling.fill_in_the_middle(
        read_corpus_table(spark, data_dir, "documents")
    )
    return fim_docs.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.pack_examples(
        docs, TokenEncoder(tokenizer), DOCUMENT_END_ID, DOCUMENT_LIMITS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def train_quality_network(docs: DataFrame, data_dir: str) -> ByteNetwork:
    """Train a quality classifier on ``docs`` with the labels in ``data_dir``, excluding the held-out fifth."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.train_classifier(docs, labels.filter(~_in_fold(0, 5)))


def get_mix_scores(docs: DataFrame, data_dir: str) -> DataFrame | None:
    """Load ``quality_scores`` from ``data_dir``, falling back to scores fitted to its labels, or None without either."""
    spark = docs.sparkSession
    if files.exists(spark, f"{data_dir}/quality_scores.parquet"):
        return read_corpus_table(spark, data_dir, "quality_scores")
    if files.exists(spark, f"{data_dir}/labels.parquet"):
        return compute_surface_scores(
            docs, read_corpus_table(spark, data_dir, "labels")
        )
    return None


def standard_mix(docs: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Build the standard mix's sampling plan for ``docs``, favouring documents with high ``scores``."""
    doc_stats = mixing.compute_document_stats(docs, scores)
    return mixing.plan_mix(
        doc_stats,
        mixing.assign_round_robin_weights(doc_stats, MIX_WEIGHTS),
        MIX_SHARE,
        MIX_MAX_EPOCHS,
    )


def build_benchmark_report(
    docs: DataFrame, data_dir: str, slop: int = 0, sort_shards: bool = True
) -> DataFrame:
    """Index ``docs`` and report their overlap with the benchmark table in ``data_dir``."""
    spark = docs.sparkSession
    index = PositionalIndex.build(docs, create_temp_dir(spark, "index"), sort_shards)
    matches = decontamination.find_benchmark_matches(
        index, read_corpus_table(spark, data_dir, "benchmark"), slop=slop
    )
    return decontamination.build_contamination_report(index, matches)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its stored schema."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(f"required table {path} does not exist")
    return spark.read.parquet(path)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
