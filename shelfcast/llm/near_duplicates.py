"""Near-duplicate document clustering by Jaccard similarity of word shingles.

1. Compute a SuperMinHash signature for each text and split it into LSH band keys. Documents with identical shingle
   sets are linked immediately, and only the one with the smallest id continues to the next step.
2. Documents that share a band key form a bucket and become candidates, whose full shingle sets are materialized once.
   Candidate pairs are never enumerated per bucket. Instead, documents are partitioned into tiles of bounded size,
   where their sets are compared and the resulting edges are reduced to a spanning forest.
3. The first pass assigns each candidate to one tile of its largest bucket, which connects almost all near duplicates
   at linear cost. The second pass covers documents that share a bucket but are not yet connected or compared, so the
   clusters include every match that an all-pairs comparison within each bucket would find.
4. Pages with a common template produce oversized buckets without being near duplicates. Before these buckets are
   tiled, exact prefix, length and positional filters (Xiao et al., 2008) prune documents that cannot gain an edge.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, slice_batches_by_bytes
from shelfcast.llm.components import (
    FOREST_SCHEMA,
    connected_components,
    union_find,
    with_component_id,
)
from shelfcast.llm.rows import select_document_texts, join_summary, exclude_documents
from shelfcast.llm.shingles import ShingleSets
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import materialize

_SKETCHES = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
_SKETCH_SLICE_BYTES = 2**20

# Bucket size in blocks, excluding the largest component, above which prefix filtering pays off. At this size a
# document would be replicated to about a dozen tiles, which costs about as much as filtering it.
_CROWDED_BLOCKS = 0.5

# Number of most frequent shingles from oversized buckets to ship to each task. The rest are looked up with a join.
_COMMON_SHINGLES = 2**16

# Columns that hold a candidate's state after the first pass.
_STANDING = ["doc_id", "n_shingles", "component_id", "tile"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH candidate generation settings.

    Two sets with similarity s share no band with a probability of about ``(1 - s ** band_rows) ** bands``: by default
    1 in 80,000 at 0.8 and 1 in 100 million at 0.85. A lower ``min_percent`` needs fewer ``band_rows``. A block holds
    about ``block_documents`` documents or ``block_shingles`` shingles, whichever limit is reached first, and a tile
    holds at most two blocks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 7
    block_documents: int = 256
    block_shingles: int = 2**18


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` per document.

    Texts are split on whitespace, with A to Z lowercased. A text shorter than one shingle yields a single shingle of
    all its words. Null and empty texts have no shingles and never match. Texts are never truncated, the
    ``min_percent`` threshold is inclusive, and an empty input returns no rows.
    """
    shingle_counts, forest = _build_components(select_document_texts(docs), similarity)
    return with_component_id(shingle_counts, "doc_id", forest).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_near_duplicates`` cluster, with all its columns."""
    _, forest = _build_components(select_document_texts(docs), similarity)
    return exclude_documents(docs, forest.select("node"))


def _build_components(
    texts: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle count of each document and the spanning forest of the clusters."""
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    exact_edges = materialize(_find_exact_duplicate_edges(non_empty), "copies")
    representatives = non_empty.join(
        broadcast_if_small(exact_edges.select(F.col("node").alias("doc_id"))),
        "doc_id",
        "left_anti",
    )
    members = materialize(_find_bucket_collisions(representatives), "buckets")

    doc_tiles = materialize(_assign_first_pass_tiles(members, similarity), "tiles")
    candidates = texts.join(
        broadcast_if_small(doc_tiles.select("doc_id")), "doc_id", "left_semi"
    )
    sets = materialize(_compute_shingle_sets(candidates, similarity), "sets")
    # Replicate each bucket's anchors (min id, max id and shortest document) to all its tiles to connect their results.
    assignments = doc_tiles.select(
        F.explode(F.array_append("anchors", F.col("doc_id"))).alias("doc_id"), "tile"
    ).distinct()
    forest = connected_components(
        exact_edges.unionByName(_verify(assignments, sets, similarity))
    )

    tiled_members = members.join(
        broadcast_if_small(doc_tiles.drop("anchors")), "doc_id"
    )
    groups = _build_candidate_groups(
        with_component_id(tiled_members, "doc_id", forest), sets, similarity
    )
    if not groups.isEmpty():
        forest = connected_components(
            forest.unionByName(
                _verify(_assign_second_pass_tiles(groups, similarity), sets, similarity)
            )
        )
    return sketches.select("doc_id", "n_shingles"), forest


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, max_bytes=_SKETCH_SLICE_BYTES):
            sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            band_keys = sets.band_keys(similarity.bands, similarity.band_rows)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "fingerprint": sets.fingerprints(),
                    "buckets": list(band_keys),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCHES)


def _compute_shingle_sets(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            shingles = pa.ListArray.from_arrays(sets.bounds, sets.hashes.view(np.int64))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _find_exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest document id with an identical shingle set."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("size")
    )
    duplicates = join_summary(sketches, groups.filter("size > 1"), "fingerprint")
    return duplicates.select(F.col("doc_id").alias("node"), "root").filter(
        "node != root"
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return one row per document and bucket, for buckets with more than one document."""
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    anchors = F.array(
        F.min("doc_id"), F.max("doc_id"), F.min_by("doc_id", "n_shingles")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), anchors.alias("anchors")
    )
    return join_summary(entries, bucket_stats.filter("size > 1"), "bucket")


def _block_count(similarity: SimilaritySettings) -> Column:
    """Return an aggregate expression for the fractional number of blocks that a group of documents fills."""
    return F.greatest(
        F.count("*") / similarity.block_documents,
        F.sum("n_shingles") / similarity.block_shingles,
    )


def _assign_first_pass_tiles(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Hash each document to a tile of its largest bucket and attach that bucket's ``anchors``."""
    largest_bucket = F.max(F.struct("size", "bucket", "anchors", "n_shingles"))
    docs = (
        members.groupBy("doc_id")
        .agg(largest_bucket.alias("home"))
        .select("doc_id", "home.*")
    )
    block_counts = docs.groupBy("bucket").agg(
        F.ceil(_block_count(similarity)).alias("blocks")
    )
    tile = F.xxhash64("bucket", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return join_summary(docs, block_counts, "bucket").select(
        "doc_id", "anchors", tile.alias("tile")
    )


def _build_candidate_groups(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build candidate groups that cover every pair within a bucket that could still merge two components."""
    groups = _find_unresolved_groups(members, similarity)
    oversized_members = groups.filter("is_crowded").select(_STANDING)
    if oversized_members.isEmpty():
        return groups
    prefix_members = _prefix_buckets(
        join_summary(sets, oversized_members.distinct(), "doc_id"),
        similarity.min_percent,
    )
    all_groups = groups.filter("not is_crowded").union(
        _find_unresolved_groups(prefix_members, similarity)
    )
    return materialize(all_groups.drop("is_crowded").distinct(), "circles")


def _find_unresolved_groups(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the documents of all buckets that span multiple components and multiple tiles.

    Near duplicates share most of their buckets, so buckets with the same smallest document id are merged into one
    deduplicated candidate group (``circle``). A bucket's largest component does not count towards ``is_crowded``:
    its documents need no comparison with each other, so assigning each to a tile is cheaper than exploding all
    their shingles.
    """
    members = materialize(members.select("bucket", *_STANDING), "standing")
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.min("doc_id").alias("first_doc"),
        F.min("tile").alias("first_tile"),
        F.max("tile").alias("last_tile"),
        _block_count(similarity).alias("load"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.min("first_doc").alias("circle"),
        (
            _has_multiple_values("component_id")
            & (F.min("first_tile") < F.max("last_tile"))
        ).alias("is_unsettled"),
        (F.sum("load") - F.max("load") > _CROWDED_BLOCKS).alias("is_crowded"),
    )
    unresolved = join_summary(members, bucket_stats.filter("is_unsettled"), "bucket")
    return materialize(
        unresolved.select("circle", "is_crowded", *_STANDING).distinct(), "circles"
    )


def _has_multiple_values(name: str) -> Column:
    return F.min(name) < F.max(name)


def _prefix_buckets(crowd: DataFrame, min_percent: int) -> DataFrame:
    """Re-bucket documents by their prefix shingles, applying length and positional filters.

    A document joins a shingle's ``bucket`` if that shingle could be the rarest one it shares with a match. Only
    shingles that occur in multiple components can contribute to a new edge. ``left`` counts a document's remaining
    shingles from the rarest shared one onwards, which bounds the overlap and hence the size of any matching set.
    """
    entries = crowd.select(*_STANDING, F.explode("shingles").alias("bucket"))
    shingle_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("frequency"),
        _has_multiple_values("component_id").alias("is_shared"),
    )
    shared_shingles = materialize(shingle_stats.filter("is_shared"), "shared")
    sort_keys = [F.desc("frequency"), "bucket"]
    frequent_shingles = (
        shared_shingles.orderBy(*sort_keys)
        .limit(_COMMON_SHINGLES)
        .toArrow()["bucket"]
        .to_numpy()
    )
    remaining = F.col("skipped") + F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*sort_keys)
    )
    size = F.col("n_shingles")
    max_match_size = F.col("reach")
    prefixes = (
        _rarer_entries(crowd, frequent_shingles, min_percent)
        .join(broadcast_if_small(shared_shingles), "bucket")
        .withColumn("left", remaining.cast("long"))
        .filter(100 * F.col("left") >= min_percent * size)
        .withColumn(
            "reach", F.floor((100 + min_percent) * F.col("left") / min_percent) - size
        )
    )
    prefixes = materialize(prefixes.select("bucket", "reach", *_STANDING), "prefixes")
    size_bounds = prefixes.groupBy("bucket").agg(
        F.min(size).alias("shortest"), F.max(max_match_size).alias("furthest")
    )
    return join_summary(prefixes, size_bounds, "bucket").filter(
        (max_match_size >= F.col("shortest")) & (size <= F.col("furthest"))
    )


def _rarer_entries(
    crowd: DataFrame, commonest: np.ndarray, min_percent: int
) -> DataFrame:
    """Explode to one row per document and shingle, omitting shingles too frequent to be in the document's prefix.

    ``skipped`` counts the omitted shingles. ``commonest`` holds the most frequent shared shingles in descending
    order of frequency. These cover template boilerplate, so most of it is dropped before the shuffle.
    """
    ranks = np.argsort(commonest)

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_frequent = commonest[ranks]

        def drop_frequent(shingles: np.ndarray) -> np.ndarray:
            positions = np.searchsorted(sorted_frequent, shingles)
            frequent_indices = np.flatnonzero(
                positions < np.searchsorted(sorted_frequent, shingles, "right")
            )
            suffix_length = max(min_percent * len(shingles) - 1, 0) // 100
            return np.delete(
                shingles,
                frequent_indices[
                    np.argsort(ranks[positions[frequent_indices]])[:suffix_length]
                ],
            )

        for batch in batches:
            pruned_shingles = pa.array(
                [drop_frequent(row.values.to_numpy()) for row in batch["shingles"]],
                pa.list_(pa.int64()),
            )
            yield batch.select(_STANDING).append_column("shingles", pruned_shingles)

    sets = crowd.select(*_STANDING, "shingles")
    pruned_sets = sets.mapInArrow(prune_batches, sets.schema).withColumn(
        "skipped", F.col("n_shingles") - F.size("shingles")
    )
    return pruned_sets.select(
        *_STANDING, "skipped", F.explode("shingles").alias("bucket")
    )


def _assign_second_pass_tiles(
    groups: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Assign tiles so that every pair in a candidate group is compared, unless both are in its largest component.

    That component's blocks are paired with the other blocks but never with each other, so a very large cluster of
    near duplicates is read once per block of documents outside it.
    """
    component_sizes = groups.groupBy("circle", "component_id").agg(
        _block_count(similarity).alias("load")
    )
    layouts = component_sizes.groupBy("circle").agg(
        F.max_by("component_id", "load").alias("main"),
        F.ceil(F.max("load")).alias("main_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("outsider_blocks"),
    )
    is_main = F.col("component_id") == F.col("main")
    doc_hash = F.xxhash64("doc_id")
    other_blocks = F.col("outsider_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(is_main, other_blocks + F.pmod(doc_hash, main_blocks)).otherwise(
        F.pmod(doc_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    with_layout = join_summary(groups, layouts, "circle")
    assignments = with_layout.select(
        "circle",
        "doc_id",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile = F.xxhash64(
        "circle", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return assignments.filter("block != partner").select("doc_id", tile.alias("tile"))


def _verify(
    seats: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare the full shingle sets within each tile and reduce the matching pairs to a spanning forest."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        doc_ids = tile["doc_id"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        hashes = shingles.flatten().to_numpy()
        offsets = lengths_to_offsets(shingles.value_lengths().to_numpy())
        left, right = ShingleSets(hashes.view(np.uint64), offsets).similar_pairs(
            similarity.min_percent
        )
        nodes, roots = union_find(doc_ids[left], doc_ids[right])
        return pa.table({"node": nodes, "root": roots})

    tiled_sets = sets.join(broadcast_if_small(materialize(seats, "seats")), "doc_id")
    return tiled_sets.groupBy("tile").applyInArrow(compare_tile, FOREST_SCHEMA)
