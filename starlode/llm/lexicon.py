"""Encodes texts as word ids using a distributed vocabulary that need not fit on one machine.

Texts are processed in *blocks* of a few megabytes. A fixed number of the most frequent words is
broadcast; each block looks up its remaining distinct words in the vocabulary table once, so that
join has no hot key. Ids are assigned by descending frequency, so frequent words take one byte, and
a word's count can be derived from its id and the short list of distinct counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from starlode.llm.arrays import list_array, lengths_to_offsets
from starlode.llm.packets import pack, unpack
from starlode.llm.tasks import map_in_chunks
from starlode.llm.words import Words
from starlode.operators.ranking import number_rows
from starlode.scratch import materialize, materialize_with_count, release

# Reserved ids: padding, start of text and out-of-vocabulary. Word ids begin at FIRST_WORD.
NOTHING, START, UNKNOWN, FIRST_WORD = range(4)

BROADCAST_WORDS = 1 << 19

_END_HASH = 0
_BLOCK_BYTES = 3 << 20
_DOCUMENT_SCHEMA = (
    "doc_ids array<long>, is_training array<boolean>, lengths array<long>"
)


@dataclass(frozen=True)
class UnigramCounts:
    """Run-length encoded word counts: the run of ids starting at ``first_ids[i]`` has ``counts[i]``.

    A corpus of N tokens has at most sqrt(2N) distinct counts.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id. ``START`` counts once per text."""
        max_id = ids.max(initial=0)
        counts = np.append(self.counts, 0)
        if max_id > 8 * len(ids):
            return counts[np.searchsorted(self.first_ids, ids, "right") - 1]
        run_lengths = np.diff(np.minimum(self.first_ids, max_id + 1), append=max_id + 1)
        return np.repeat(counts, run_lengths)[ids]

    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word counts and the number of words with each count."""
        return self.counts[FIRST_WORD:], np.diff(self.first_ids)[FIRST_WORD:]

    @property
    def n_words(self) -> int:
        return int(self.first_ids[-1]) - FIRST_WORD

    @property
    def n_tokens(self) -> int:
        return int(np.dot(*self.spectrum()))


@dataclass(frozen=True)
class TokenBlocks:
    """A materialized table of ``block, doc_ids, is_training, lengths, tokens`` and its row count."""

    table: DataFrame
    n_blocks: int


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary of the training texts.

    Tokens are split on ASCII whitespace, ASCII-lowercased and identified by their 64-bit hash.
    Every text, even an empty or null one, also has one end token.
    """

    frequent: Broadcast[pd.Index]
    rare: DataFrame
    unigrams: UnigramCounts

    @classmethod
    def learn(cls, docs: DataFrame) -> "Lexicon":
        """Count the words in all rows and assign ids by descending frequency."""
        texts = docs.selectExpr("coalesce(text, '') AS text")
        partial_counts = map_in_chunks(
            texts, _count_words, "word long, n long", piece_bytes=2 * _BLOCK_BYTES
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(expr("-sum(n) AS rarity"))
        )
        ranked = number_rows(word_counts, ["rarity", "word"], "rank")
        release(word_counts)

        histogram = ranked.groupBy("rarity").agg(
            F.count("*"), expr(f"any(word = {_END_HASH})")
        )
        neg_counts, n_words, has_end = (
            np.array(sorted(histogram.collect()), np.int64).reshape(-1, 3).T
        )
        unigrams = UnigramCounts(
            np.append(np.arange(FIRST_WORD), FIRST_WORD + lengths_to_offsets(n_words)),
            np.append([0, -neg_counts @ has_end, 0], -neg_counts),
        )
        is_frequent = col("rank") < BROADCAST_WORDS
        top_words = (
            ranked.where(is_frequent).select("rank", "word").toArrow().sort_by("rank")
        )
        frequent = docs.sparkSession.sparkContext.broadcast(
            pd.Index(top_words["word"].to_numpy())
        )
        rare = ranked.where(~is_frequent).selectExpr(
            "word", f"rank + {FIRST_WORD} AS id"
        )
        return cls(frequent, rare, unigrams)

    def encode(self, docs: DataFrame, is_training: Column) -> TokenBlocks:
        """Encode all rows as word ids with their ``is_training`` flag. Null flags become false."""
        rows = docs.select(
            col("doc_id").cast("long"),
            coalesce("text", lit("")).alias("text"),
            coalesce(is_training, lit(False)).alias("is_training"),
        )
        frequent = self.frequent
        draft_blocks = map_in_chunks(
            rows,
            lambda batch: _encode_draft_block(frequent.value, batch),
            f"{_DOCUMENT_SCHEMA}, rare array<long>, tokens binary",
            piece_bytes=_BLOCK_BYTES,
        )
        draft_blocks = materialize(
            draft_blocks.withColumn("block", monotonically_increasing_id())
        )
        rare_words = draft_blocks.selectExpr(
            "block AS asker", "posexplode(rare) AS (place, word)"
        )
        rare_ids = rare_words.join(self.rare, "word").select("asker", "place", "id")
        cogrouped = draft_blocks.groupBy("block").cogroup(rare_ids.groupBy("asker"))
        schema = f"block long, {_DOCUMENT_SCHEMA}, tokens binary"
        blocks = TokenBlocks(
            *materialize_with_count(cogrouped.applyInArrow(_resolve_rare_ids, schema))
        )
        release(draft_blocks)
        return blocks


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dictionary-encoded tokens, their distinct hashes and the token count per text."""
    words = Words.of(pc.ascii_lower(texts))
    tokens, distinct_hashes = pd.factorize(
        np.insert(words.hashes(), np.cumsum(words.counts), _END_HASH)
    )
    return tokens, distinct_hashes.view(np.int64), words.counts + 1


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    tokens, distinct_hashes, _ = _tokenize(batch["text"])
    yield pa.record_batch({"word": distinct_hashes, "n": np.bincount(tokens)})


def _encode_draft_block(
    frequent_words: pd.Index, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Encode a batch as one block whose highest ids are placeholders for the words in ``rare``."""
    tokens, distinct_hashes, lengths = _tokenize(batch["text"])
    ranks = frequent_words.get_indexer(distinct_hashes)
    rare_indices = np.flatnonzero(ranks < 0)
    ranks[rare_indices] = len(frequent_words) + np.arange(len(rare_indices))
    list_columns = {
        "doc_ids": batch["doc_id"],
        "is_training": batch["is_training"],
        "lengths": lengths,
        "rare": distinct_hashes[rare_indices],
    }
    row = {
        name: list_array(values, [len(values)]) for name, values in list_columns.items()
    }
    yield pa.record_batch({**row, "tokens": pack([(FIRST_WORD + ranks)[tokens]])})


def _resolve_rare_ids(draft: pa.Table, answers: pa.Table) -> pa.Table:
    (tokens,) = unpack(draft["tokens"].combine_chunks(), 1)
    rare_ids = np.full(len(draft["rare"][0]), UNKNOWN)
    rare_ids[answers["place"].to_numpy()] = answers["id"].to_numpy()
    first_placeholder = tokens.max() + 1 - len(rare_ids)
    is_rare = tokens >= first_placeholder
    tokens[is_rare] = rare_ids[tokens[is_rare] - first_placeholder]
    return draft.drop_columns(["rare", "tokens"]).append_column(
        "tokens", pack([tokens])
    )
