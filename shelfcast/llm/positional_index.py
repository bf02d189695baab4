"""A positional inverted index with phrase and proximity search, built with DataFrame functions only."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.rows import select_document_texts
from shelfcast.llm.words import ALPHANUMERIC_RULE
from shelfcast.operators.joins import broadcast_if_small, hint_sort_merge
from shelfcast.sources.scratch import materialize

# End-of-document sentinel. Words are never empty, so it cannot collide with a real word.
_END = ""

# With a dictionary page that fits a file's vocabulary and delta-encoded positions, a posting takes about three bytes.
_COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#position": "false",
    "parquet.dictionary.page.size": str(16 * 2**20),
}

# Target text size per sorted shard. During the sort, postings use over ten times the memory of their source text.
_SHARD_TEXT_BYTES = 5 * 2**20

# Postings near a candidate match are selected in blocks of 2 ** _STRETCH_BITS words.
_STRETCH_BITS = 5


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored under ``path``, with one posting ``(term, doc_id, position)`` for every word in a corpus.

    A term is the 64-bit hash of a word. Postings are sharded by document, so they are never shuffled and a frequent
    term's posting list is spread across all shards. Each shard is sorted by term, so Parquet stores a posting list
    as one run and a term lookup reads only the relevant pages.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, sort_shards: bool = True
    ) -> "PositionalIndex":
        """Index all documents, without truncation, in a new directory. Null and empty texts have no words.

        For an index that is searched only once, disable ``sort_shards`` to skip the shuffle and sort. Search results
        are the same either way.
        """
        index = cls(docs.sparkSession, path)
        words = F.concat(ALPHANUMERIC_RULE.column(F.col("text")), F.array(F.lit(_END)))
        texts = (
            _repartition_into_shards(select_document_texts(docs))
            if sort_shards
            else select_document_texts(docs)
        )
        word_positions = texts.select(
            "doc_id", F.posexplode(words).alias("position", "word")
        )
        postings = word_positions.select(
            _hash_term(F.col("word")), "doc_id", "position"
        )
        shards = postings.sortWithinPartitions("term") if sort_shards else postings
        shards.write.format("parquet").options(**_COMPACT_PARQUET).save(
            f"{path}/postings"
        )
        end_markers = index.postings().filter(F.col("term") == _hash_term(F.lit(_END)))
        end_markers.select(
            "doc_id", F.col("position").cast("long").alias("n_words")
        ).write.parquet(f"{path}/lengths")
        index.postings().groupBy("term").agg(
            F.count("*").alias("frequency")
        ).write.parquet(f"{path}/frequencies")
        return index

    def postings(self) -> DataFrame:
        return self._read("postings", "term long, doc_id long, position int")

    def term_frequencies(self) -> DataFrame:
        return self._read("frequencies", "term long, frequency long")

    def document_lengths(self) -> DataFrame:
        return self._read("lengths", "doc_id long, n_words long")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases`` (unique ``phrase_id``, ``terms``), with ``first_word`` and ``last_word``.

        A phrase matches at ``start`` if its i-th term is at position ``start + i``. With ``slop``, a term may appear
        up to that many positions later, provided at least one term is at its exact position. This allows for
        inserted, deleted and transposed words. A single word may then match several occurrences of a term that the
        phrase repeats within that distance.

        The postings are scanned once to extract the posting lists of the query terms. The lists of each phrase's two
        rarest terms are intersected first, and the longer lists are joined only near the remaining candidates.
        """
        words = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "word")
        )
        terms = materialize(
            words.select("phrase_id", "offset", _hash_term(F.col("word"))), "terms"
        )
        rarest_terms = self._rarest_terms(terms)
        postings = self._cut_out_lists(terms, rarest_terms)
        starts = materialize(
            _intersect_rarest_terms(
                materialize(postings.filter("is_rarest"), "short-lists"),
                rarest_terms,
                slop,
            ),
            "starts",
        )

        expected = starts.join(broadcast_if_small(terms), "phrase_id").withColumn(
            "delay", _slop_offsets(slop)
        )
        expected = expected.withColumn(
            "position", F.col("start") + F.col("offset") + F.col("delay")
        )
        term_matches = expected.join(
            hint_sort_merge(_filter_postings_near_starts(postings, starts, slop)),
            ["doc_id", "position", "term"],
        )

        match_keys = ["phrase_id", "doc_id", "start", "length"]
        nearest_matches = term_matches.groupBy(*match_keys, "offset").agg(
            F.min("delay").alias("delay"), F.min("position").alias("at")
        )
        return (
            nearest_matches.groupBy(*match_keys)
            .agg(
                ((F.count("*") == F.col("length")) & (F.min("delay") == 0)).alias(
                    "is_match"
                ),
                F.min("at").alias("first_word"),
                F.max("at").alias("last_word"),
                (F.max("delay") == 0).alias("is_exact"),
            )
            .filter("is_match")
            .select(
                "phrase_id", "doc_id", "start", "first_word", "last_word", "is_exact"
            )
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _rarest_terms(self, terms: DataFrame) -> DataFrame:
        """Return each phrase's two least frequent terms, dropping phrases with a term that is not in the index."""
        frequencies = materialize(
            self.term_frequencies().join(
                _select_distinct_terms(terms, "term"), "term", "left_semi"
            ),
            "known",
        )
        sort_key = F.struct(
            F.zeroifnull("frequency").alias("frequency"), "term", "offset"
        )
        ranked = (
            terms.join(broadcast_if_small(frequencies), "term", "left")
            .groupBy("phrase_id")
            .agg(F.sort_array(F.collect_list(sort_key)).alias("terms"))
        )
        first = F.get("terms", 0)
        second = F.coalesce(F.get("terms", 1), first)
        rarest_terms = ranked.filter(first.frequency > 0).select(
            "phrase_id",
            F.size("terms").alias("length"),
            first.term.alias("first_term"),
            first.offset.alias("first_offset"),
            second.term.alias("second_term"),
            (second.offset - first.offset).alias("gap"),
        )
        return materialize(rarest_terms, "rarest")

    def _cut_out_lists(self, terms: DataFrame, rarest_terms: DataFrame) -> DataFrame:
        """Materialize the postings of all ``terms``, setting ``is_rarest`` for any phrase's two rarest terms."""
        flagged_terms = rarest_terms.select(
            F.explode(F.array("first_term", "second_term")).alias("term"),
            F.lit(True).alias("mark"),
        )
        query_terms = (
            flagged_terms.union(terms.select("term", F.lit(False)))
            .groupBy("term")
            .agg(F.max("mark").alias("is_rarest"))
        )
        return materialize(
            self.postings().join(broadcast_if_small(query_terms), "term"), "lists"
        )


def _repartition_into_shards(texts: DataFrame) -> DataFrame:
    """Repartition the texts to keep each task's sort small, regardless of the input split size."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = math.ceil(text_bytes / _SHARD_TEXT_BYTES)
    return texts.repartition(num_shards, "doc_id") if num_shards > 1 else texts


def _hash_term(word: Column) -> Column:
    return F.xxhash64(word).alias("term")


def _intersect_rarest_terms(
    postings: DataFrame, rarest_terms: DataFrame, slop: int
) -> DataFrame:
    """Return the candidate start positions at which both of a phrase's two rarest terms match.

    Overlapping phrases often have the same pair of terms at the same distance, so they share one intersection.
    """
    pair_keys = ["first_term", "second_term", "gap"]
    shifted = postings.withColumn("delay", _slop_offsets(slop)).withColumn(
        "place", F.col("position") - F.col("delay")
    )
    first_postings = shifted.join(
        broadcast_if_small(rarest_terms.select(*pair_keys).distinct()),
        F.col("term") == F.col("first_term"),
    )
    expected = first_postings.select(
        "doc_id", *pair_keys, (F.col("place") + F.col("gap")).alias("place")
    )
    second_postings = shifted.select(
        "doc_id", "place", F.col("term").alias("second_term")
    )
    pair_matches = expected.join(
        hint_sort_merge(second_postings),
        ["doc_id", "place", "second_term"],
        "left_semi",
    ).distinct()
    start = F.col("place") - F.col("gap") - F.col("first_offset")
    return pair_matches.join(broadcast_if_small(rarest_terms), pair_keys).select(
        "phrase_id", "length", "doc_id", start.alias("start")
    )


def _filter_postings_near_starts(
    postings: DataFrame, starts: DataFrame, slop: int
) -> DataFrame:
    """Keep only the postings in blocks of text that overlap a candidate match in ``starts``."""
    first_block, last_block = (
        F.shiftright(F.col("start") + offset, _STRETCH_BITS)
        for offset in (0, F.col("length") + slop - 1)
    )
    covered_blocks = starts.select(
        "doc_id", F.explode(F.sequence(first_block, last_block)).alias("number")
    )
    block_keys = materialize(
        covered_blocks.select(
            F.xxhash64("doc_id", "number").alias("stretch")
        ).distinct(),
        "stretches",
    )
    block_key = F.xxhash64("doc_id", F.shiftright("position", _STRETCH_BITS))
    return postings.join(
        broadcast_if_small(block_keys), block_key == F.col("stretch"), "left_semi"
    )


def _select_distinct_terms(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct terms for a join. They often fit in a broadcast even when the full table does not."""
    return broadcast_if_small(df.select(F.col(column).alias("term")).distinct())


def _slop_offsets(slop: int) -> Column:
    """Generate each allowed offset of a term from its exact position, from 0 to ``slop``."""
    return F.explode(F.sequence(F.lit(0), F.lit(slop))) if slop else F.lit(0)
