"""Per-document token counts under a unigram tokenizer.

A pre-token is a whitespace-delimited string with its case preserved and one space prepended. Its tokens are the pieces
of its most probable (Viterbi) segmentation. Each distinct pre-token in the corpus is segmented once, and results are
reused across common prefixes.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.rows import select_document_texts
from shelfcast.llm.vocabulary import WORD_START, Vocabulary
from shelfcast.llm.word_totals import count_words, sum_over_words
from shelfcast.llm.words import WHITESPACE_RULE, WordRule
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

PRE_TOKEN_RULE = WordRule(WHITESPACE_RULE.pattern, fold_case=False)

# The trie is cleared once it exceeds this many nodes. The input is sorted, so old branches are not needed again.
_MAX_TRIE_NODES = 200_000


class PrefixTrie:
    """A trie of pre-tokens whose nodes cache the score and token count of their prefix's best segmentation."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Index every suffix of every piece, so the backward search for a prefix's last piece can stop at the first miss.
        self._endings = {
            piece[start:]: -math.inf
            for piece in vocabulary.pieces
            for start in range(1, len(piece))
        }
        self._endings.update(zip(vocabulary.pieces, vocabulary.scores.tolist()))
        self.clear()

    def __len__(self) -> int:
        return len(self._children)

    def clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = [0.0], [0]

    def insert(self, pre_token: bytes) -> int:
        """Insert a pre-token, creating any missing nodes, and return its token count."""
        path = [0]
        for byte in pre_token:
            edge = path[-1] * 256 + byte
            if edge not in self._children:
                self._children[edge] = self._extend(path, pre_token)
            path.append(self._children[edge])
        return self._counts[path[-1]]

    def _extend(self, path: list[int], pre_token: bytes) -> int:
        """Create the next node on ``path`` from the best ancestor plus one piece. Ties go to the longer piece."""
        end = len(path)
        best_score = -math.inf
        best_ancestor = 0
        for start in reversed(range(end)):
            piece_score = self._endings.get(pre_token[start:end])
            if piece_score is None:
                break
            score = self._scores[path[start]] + piece_score
            if score >= best_score:
                best_score, best_ancestor = score, path[start]
        self._scores.append(best_score)
        self._counts.append(self._counts[best_ancestor] + 1)
        return len(self._scores) - 1


def count_pre_tokens(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct pre-token in ``text`` as ``word``, with its corpus frequency ``count`` and ``n_tokens``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(vocabulary)
        for batch in batches:
            token_counts = []
            for word in batch["word"].to_numpy(zero_copy_only=False):
                if len(trie) > _MAX_TRIE_NODES:
                    trie.clear()
                token_counts.append(trie.insert(WORD_START + word))
            yield batch.append_column("n_tokens", pa.array(token_counts, pa.int64()))

    pre_tokens = materialize(
        count_words(texts, PRE_TOKEN_RULE).select("word", "count"), "pre-tokens"
    )
    # Range-partition and sort so that pre-tokens with a common prefix are adjacent within a partition.
    sorted_df = pre_tokens.repartitionByRange(
        get_shuffle_partitions(pre_tokens), "word"
    ).sortWithinPartitions("word")
    return sorted_df.mapInArrow(
        segment_batches, "word binary, count long, n_tokens long"
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` for the full text of each document.

    Null, empty and whitespace-only texts have zero tokens. Out-of-vocabulary characters fall back to one token per
    byte, and pre-tokens have no length limit. Ties between equally probable segmentations go to the one with the longer
    last piece. Empty input returns no rows.
    """
    texts = select_document_texts(docs)
    lexicon = materialize(count_pre_tokens(texts, vocabulary), "lexicon")
    totals = sum_over_words(texts, PRE_TOKEN_RULE, lexicon, ["n_tokens"])
    return totals.select("doc_id", F.col("n_words").alias("n_pre_tokens"), "n_tokens")
