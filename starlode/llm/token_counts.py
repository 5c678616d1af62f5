"""Per-document token counts for a byte-level BPE vocabulary.

Most pre-tokens encode to a single token. Vocabulary membership does not guarantee this, since an
entry may be unreachable through the merge rules. Every entry is therefore encoded once up front,
and those that produce a single token are stored in ``CountingTables.whole``. A pre-token in that
set counts as 1. Only the rest go through BPE merging, once per distinct pre-token in each chunk.
No shuffle is required.
"""

import heapq
import json
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from starlode.llm.arrays import segment_sums
from starlode.llm.bpe import build_byte_alphabet
from starlode.llm.pre_tokens import pre_tokenize
from starlode.llm.tasks import make_text_udf
from starlode.llm.words import to_byte_buffers
from starlode.sources.filesystem import HadoopPath

_CHUNK_BYTES = 2 << 20

# Vectorized merging is quadratic in byte length, so longer strings use a heap-based merge.
_MAX_VECTORIZED_LENGTH = 96


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library for the same tokenizer JSON file.

    No special tokens are added, but any that appear in a text count as one token each. Truncation
    and padding settings are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        broadcast_tables = sc.broadcast(
            CountingTables.of(HadoopPath(sc, path).read_text())
        )
        self._n_tokens = make_text_udf(
            spark,
            lambda texts: pa.array(broadcast_tables.value.count(texts)),
            "long",
            _CHUNK_BYTES,
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_bytes, n_tokens`` for each row; empty input gives empty output.

        A null or empty text has zero bytes and zero tokens. Null and duplicate IDs pass through,
        and invalid UTF-8 is tokenized as replacement characters. Texts are never split, so memory
        use is proportional to text size.
        """
        text = coalesce(docs["text"], lit(""))
        return docs.select(
            "doc_id",
            octet_length(text).cast("long").alias("n_bytes"),
            self._n_tokens(make_valid_utf8(text)).alias("n_tokens"),
        )


class CountingTables:
    """Lookup tables for token counting: the merge rules and the single-token strings (``whole``).

    ``merge_rules`` are pairs of byte strings in priority order.
    """

    def __init__(
        self,
        merge_rules: Sequence[tuple[bytes, bytes]],
        special_tokens: Sequence[str] = (),
    ):
        entries = [
            *(bytes([byte]) for byte in range(256)),
            *(a + b for a, b in merge_rules),
        ]
        token_ids = {entry: id_ for id_, entry in enumerate(dict.fromkeys(entries))}
        self._border = len(token_ids)
        self._never = len(merge_rules)
        rank_by_pair = {
            self._pair(token_ids[a], token_ids[b]): rank
            for rank, (a, b) in enumerate(merge_rules)
            if a in token_ids and b in token_ids
        }
        self._pairs = pd.Index(list(rank_by_pair), dtype=np.int64)
        self._ranks = np.array([*rank_by_pair.values(), self._never], np.int32)
        self._results = np.array([token_ids[a + b] for a, b in merge_rules], np.int32)
        self._byte_ranks = self._rank(*np.divmod(np.arange(1 << 16), 256)).reshape(
            256, 256
        )

        self._specials = tuple(special_tokens)
        vocabulary = pa.array(list(token_ids), pa.binary())
        single_token_entries = vocabulary.filter(self.merged_lengths(vocabulary) == 1)
        self.whole = pa.concat_arrays(
            [
                single_token_entries,
                pa.array(special_tokens, pa.string()).cast(pa.binary()),
            ]
        )

    @classmethod
    def of(cls, description: str) -> "CountingTables":
        """Build the tables from the contents of a tokenizer JSON file."""
        spec = json.loads(description)
        _validate_tokenizer_spec(spec)
        char_to_byte = build_byte_alphabet()
        merges = spec["model"]["merges"]
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in merges)
        merge_rules = [
            (bytes(map(char_to_byte.get, a)), bytes(map(char_to_byte.get, b)))
            for a, b in pairs
        ]
        return cls(merge_rules, [token["content"] for token in spec["added_tokens"]])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, n_pre_tokens = pre_tokenize(texts, self._specials)
        encoded = pre_tokens.dictionary_encode()
        needs_merging = ~pc.is_in(encoded.dictionary, self.whole).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(needs_merging), np.int64)
        token_counts[needs_merging] = self.merged_lengths(
            encoded.dictionary.filter(needs_merging)
        )
        return segment_sums(token_counts[encoded.indices.to_numpy()], n_pre_tokens)

    def merged_lengths(self, strings: pa.Array) -> np.ndarray:
        """Return the token count of each byte string after all applicable merges.

        Strings with the same token count form a matrix, padded on both sides with a sentinel token
        that never merges. Each step applies every row's highest-priority merge, then carries the
        rows over to the matrix of strings that are one token shorter.
        """
        data, offsets = to_byte_buffers(strings)
        byte_lengths = np.diff(offsets)
        token_counts = np.minimum(byte_lengths, 1)
        for i in np.flatnonzero(byte_lengths > _MAX_VECTORIZED_LENGTH):
            token_counts[i] = self._merge_by_heap(
                data[offsets[i] : offsets[i + 1]].tolist()
            )

        carryover = ()
        for length in range(
            byte_lengths[byte_lengths <= _MAX_VECTORIZED_LENGTH].max(initial=0), 1, -1
        ):
            new_ids = np.flatnonzero(byte_lengths == length)
            state = new_ids, *self._unmerged(
                data[offsets[new_ids, None] + np.arange(length)]
            )
            string_ids, tokens, ranks = (
                map(np.concatenate, zip(state, carryover)) if carryover else state
            )
            can_merge = ranks.min(axis=1) < self._never
            token_counts[string_ids[~can_merge]] = length
            carryover = string_ids[can_merge], *self._merge_once(
                tokens[can_merge], ranks[can_merge]
            )
        return token_counts

    def _unmerged(self, byte_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of bytes as sentinel-padded tokens, and the merge rank of each adjacent pair."""
        n_rows, length = byte_rows.shape
        tokens = np.full((n_rows, length + 2), self._border, np.int32)
        ranks = np.full((n_rows, length + 1), self._never, np.int32)
        tokens[:, 1:-1], ranks[:, 1:-1] = (
            byte_rows,
            self._byte_ranks[byte_rows[:, :-1], byte_rows[:, 1:]],
        )
        return tokens, ranks

    def _merge_once(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's leftmost highest-priority pair; only the two adjacent ranks change."""
        rows = np.arange(len(ranks))
        merge_pos = ranks.argmin(axis=1)
        merged = self._results[ranks[rows, merge_pos]]
        is_unshifted = np.arange(ranks.shape[1]) <= merge_pos[:, None]
        tokens = np.where(is_unshifted, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_unshifted[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[rows, merge_pos] = merged
        ranks[rows, merge_pos - 1] = self._rank(tokens[rows, merge_pos - 1], merged)
        ranks[rows, merge_pos] = self._rank(merged, tokens[rows, merge_pos + 1])
        return tokens, ranks

    def _merge_by_heap(self, byte_values: list[int]) -> int:
        tokens, n_tokens = [self._border, *byte_values, self._border], len(byte_values)
        prev_pos = list(range(-1, n_tokens + 1))
        next_pos = list(range(1, n_tokens + 3))

        def rank_at(pos: int) -> int:
            return self._rank_by_pair.get(
                self._pair(tokens[pos], tokens[next_pos[pos]]), self._never
            )

        heap = sorted((rank_at(pos), pos) for pos in range(n_tokens))
        while heap[0][0] < self._never:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                tokens[pos], tokens[next_pos[pos]] = (
                    int(self._results[rank]),
                    self._border,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                n_tokens -= 1
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return n_tokens

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._pairs.get_indexer(self._pair(left.astype(np.int64), right))
        ]

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self._border + 1) + right


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or spec["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or not build_byte_alphabet().keys() <= model["vocab"].keys()
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE tokenizers without a normaliser are supported"
        )
