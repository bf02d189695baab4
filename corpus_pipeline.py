"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``, ``labels``
and ``benchmark`` as Parquet. All stages handle edge cases the same way: rows with a null ``doc_id`` are dropped,
duplicate ids count once, null text is treated as empty, text is never truncated, extra columns pass through
unchanged regardless of their names, and empty input gives empty output. Thresholds are inclusive.
"""

import sys
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import (
    cli,
    decontamination,
    mixing,
    near_duplicates,
    quality,
    queries,
)
from shelfcast.sources.scratch import materialize, materialize_and_clean_up

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on labelled documents and drop those it rejects. Scores are saved for mixing."""
    scores = materialize(
        quality.score_documents(docs, queries.train_quality_network(docs, sf_dir)),
        "scores",
        scoped=False,
    )
    scores.createOrReplaceTempView(get_scores_view_name(sf_dir))
    return quality.filter_by_quality(docs, scores)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontamination.drop_contaminated(
        docs, queries.build_benchmark_report(docs, sf_dir, sort_shards=False)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the standard mix, numbered in an appended column. Empty texts are dropped.

    Documents are weighted by classifier score, or by ``queries.get_mix_scores`` if this session has not scored them.
    """
    view_name = get_scores_view_name(sf_dir)
    scores = (
        spark.table(view_name)
        if spark.catalog.tableExists(view_name)
        else queries.get_mix_scores(docs, sf_dir)
    )
    return mixing.apply_mix(docs, queries.standard_mix(docs, scores))


def get_scores_view_name(sf_dir: str) -> str:
    """Return the name of the temp view holding ``doc_id`` and ``score`` for the documents in ``sf_dir``."""
    return f"quality_scores_{zlib.crc32(sf_dir.encode()):08x}"


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized to shared storage and read by the next."""
    return _run_stages(spark, STAGES, sf_dir)


def _run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run stages in order, deleting each one's scratch tables and upstream result once its output is materialized."""
    if not stages:
        return queries.read_corpus_table(spark, sf_dir, "documents")
    *upstream, (name, stage) = stages
    return materialize_and_clean_up(
        spark, lambda: stage(spark, _run_stages(spark, upstream, sf_dir), sf_dir), name
    )


if __name__ == "__main__":
    sys.exit(cli.main(jobs=[run]))
