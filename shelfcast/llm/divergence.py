"""Measure vocabulary divergence between the sources of each language and find each source's distinctive terms.

A language's vocabulary is the V terms that meet a minimum document frequency. A *group*, one source within one
language, assigns each term a smoothed share in parts per billion: ``1 + floor(10**9 * (count + s) / (N + s * V))``,
where N is the group's total count over all V terms. Shares for the whole language are computed the same way. The
distance between shares p and q is ``floor((p - q)**2 / (p + q))``, and its sum over all terms is the triangular
discrimination. All arithmetic is on integers, so results do not depend on summation order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.iceberg import find_frequent_terms, compute_partial_term_counts
from shelfcast.llm.rows import select_document_texts
from shelfcast.llm.words import LETTERS_RULE
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.operators.ranking import get_top_n_per_group
from shelfcast.sources.scratch import materialize

SHARE_SCALE = 10**9

_GROUP = ["lang", "source"]


@dataclass(frozen=True)
class AuditSettings:
    """Settings for the source audit.

    The vocabulary includes terms in at least ``min_documents`` documents, and ``top_terms`` are reported per group.
    Sources are compared in tiles of about ``tile_terms`` terms and two blocks of about ``block_sources`` sources.
    """

    min_documents: int = 10
    smoothing: int = 2
    top_terms: int = 10
    tile_terms: int = 4096
    block_sources: int = 64


def audit_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every group, in two parts.

    - ``pair``: the distance to each other source of the same language, over the whole vocabulary.
    - ``term``: the top terms that occur in the group with a larger share than in its language, ranked by distance.

    Terms are runs of letters, with A to Z lower-cased; neither terms nor texts are truncated. Ranks start at 1 in
    descending order of value, with ties broken by the item's UTF-8 bytes. A null text, language or source is treated
    as empty. A group without terms has uniform shares, and all distances are 0 in a language with an empty vocabulary.
    Duplicate documents with different ids are all counted. Empty input returns no rows.
    """
    texts = select_document_texts(docs, *_GROUP)
    partial_counts = compute_partial_term_counts(texts, LETTERS_RULE)
    vocabulary = find_frequent_terms(partial_counts, settings.min_documents).select(
        "lang", "term"
    )
    in_vocabulary = partial_counts.join(
        broadcast_if_small(vocabulary), ["lang", "term"], "left_semi"
    )
    source_counts = in_vocabulary.select("lang", "term", F.inline("uses"))
    counts = materialize(
        source_counts.groupBy(*_GROUP, "term").agg(F.sum("count").alias("count")),
        "counts",
    )
    groups = materialize(_compute_group_totals(texts, counts, vocabulary), "groups")
    shares = counts.join(broadcast_if_small(groups), _GROUP).withColumn(
        "share", _scaled_share(F.col("count"), "total", settings)
    )

    order = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(*order))
    pairs = _compute_pairwise_distances(shares, groups, settings).withColumns(
        {"part": F.lit("pair"), "rank": rank}
    )
    terms = get_top_n_per_group(
        _find_overrepresented_terms(shares, settings),
        _GROUP,
        order,
        settings.top_terms,
        "rank",
    )
    return pairs.unionByName(terms.withColumn("part", F.lit("term"))).select(
        *_GROUP, "part", "item", "value", "rank"
    )


def _compute_group_totals(
    texts: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each group's ``total`` count, with its language's ``lang_total``, ``n_sources`` and ``n_terms``."""
    totals = (
        counts.unionByName(texts.select(*_GROUP), allowMissingColumns=True)
        .groupBy(*_GROUP)
        .agg(F.zeroifnull(F.sum("count")).alias("total"))
    )
    vocabulary_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    lang_window = Window.partitionBy("lang")
    return totals.join(hint_sort_merge(vocabulary_sizes), "lang", "left").withColumns(
        {
            "lang_total": F.sum("total").over(lang_window),
            "n_sources": F.count("*").over(lang_window),
            "n_terms": F.zeroifnull("n_terms"),
        }
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _scaled_share(count: Column, total_col: str, settings: AuditSettings) -> Column:
    """Compute the smoothed share, using decimals because the product overflows 64 bits at ten billion occurrences."""
    smoothed_total = F.greatest(
        F.col(total_col) + settings.smoothing * F.col("n_terms"), F.lit(1)
    )
    return 1 + _integer_divide(
        (count + settings.smoothing).cast("decimal(20,0)") * SHARE_SCALE, smoothed_total
    )


def _find_overrepresented_terms(
    shares: DataFrame, settings: AuditSettings
) -> DataFrame:
    lang_count = F.sum("count").over(Window.partitionBy("lang", "term"))
    group_share = F.col("share")
    lang_share = F.col("usual")
    overrepresented = shares.withColumn(
        "usual", _scaled_share(lang_count, "lang_total", settings)
    ).filter(group_share > lang_share)
    distance = _integer_divide(
        (group_share - lang_share) * (group_share - lang_share),
        group_share + lang_share,
    )
    return overrepresented.select(
        *_GROUP, F.col("term").cast("string").alias("item"), distance.alias("value")
    )


def _compute_pairwise_distances(
    shares: DataFrame, groups: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Sum the distances between sources per tile, to avoid generating a row for every term and source pair.

    Each group also adds a null-term row to each of its tiles, holding its default share for terms it never uses.
    """
    n_shards = F.greatest(F.ceil(F.col("n_terms") / settings.tile_terms), F.lit(1))
    n_blocks = F.ceil(F.col("n_sources") / settings.block_sources)
    default_shares = groups.withColumn(
        "share", _scaled_share(F.lit(0), "total", settings)
    )
    tile_assignments = (
        shares.withColumn("shard", F.pmod(F.xxhash64("term"), n_shards))
        .unionByName(
            default_shares.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
            ),
            allowMissingColumns=True,
        )
        .withColumn("block", F.pmod(F.xxhash64("source"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
    )
    tile_key = ["lang", "n_terms", "shard", "left", "right"]
    tiles = tile_assignments.select(
        *tile_key, "block", "source", "term", "share"
    ).groupBy(*tile_key)
    partial_distances = tiles.applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value long"
    )
    return partial_distances.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def _compute_tile_distances(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise distances.

    Shard 0 adds a baseline that assumes neither source uses any term, and each shard corrects it for its own terms.
    """

    def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left - right) ** 2 // (left + right)

    lang, n_terms, shard, left_block, right_block = (part.as_py() for part in key)
    group_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.drop_null()
    sources = group_rows["source"].combine_chunks()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    default_shares = group_rows["share"].to_numpy()
    block = group_rows["block"].to_numpy()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    shares[
        pc.index_in(term_rows["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["share"].to_numpy()

    distances = np.array(
        [distance(source_shares, shares).sum(axis=1) for source_shares in shares]
    )
    distances += (n_terms * (shard == 0) - len(terms.dictionary)) * distance(
        default_shares[:, None], default_shares
    )
    side = np.arange(len(block)) if left_block == right_block else block
    source_idx, other_idx = np.nonzero(side[:, None] != side)
    pairs = {
        "source": sources.take(source_idx),
        "item": sources.take(other_idx),
        "value": distances[source_idx, other_idx],
    }
    return pa.table({"lang": pa.repeat(lang, len(source_idx)), **pairs})
