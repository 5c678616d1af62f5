"""Encode documents to token ids and decode them back with a byte-level BPE vocabulary.

No shuffle is required. Each task splits its texts into segments at safe word boundaries and encodes
each distinct segment once, using :mod:`starlode.llm.bpe_merges`. Most segments are a single plain
word. The rest go through the tokenizer file's own normalizer and pre-tokenizer in the
``tokenizers`` package, so that letters are classified by that package's Unicode tables.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starlode.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from starlode.llm.bpe_merges import MergeRules
from starlode.llm.tasks import map_in_chunks, ship_package
from starlode.llm.words import from_byte_buffers, is_space, to_byte_buffers
from starlode.sources.filesystem import HadoopPath

# Special tokens use one-character placeholders from this code point up, beyond the byte alphabet.
_FIRST_SPECIAL_LETTER = 0x200

# Two pre-tokenization configs are supported. One leaves the text unchanged and attaches a space to
# the next word. The other uses these normalizers and this split pattern, and drops all whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# In both configs, a segment matching this pattern is a single word, and there is always a word
# boundary between an ASCII letter and one of these punctuation marks.
_PLAIN_WORD_PATTERN = "^ [A-Za-zß-öø-ÿ]+$"
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!?;:"))


class BpeCodec:
    """BPE encoder and decoder that matches the ``tokenizers`` library for the same JSON file.

    No special tokens are added, but any that appear in the text are encoded as their ids;
    truncation and padding settings are ignored. Null or blank text has no tokens. Rows are processed
    independently, so null and duplicate ids pass through and empty input gives empty output. Text
    is never truncated, so memory usage grows with document length.
    """

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        sc = spark.sparkContext
        self._vocabulary = sc.broadcast(Vocabulary(HadoopPath(sc, path).read_text()))

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return ``doc_id, ids`` for each row, plus the ``decoded`` text if ``with_decoded``."""
        vocab_broadcast = self._vocabulary

        def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            columns = {
                "doc_id": batch["doc_id"],
                "ids": vocab_broadcast.value.encode(batch["text"]),
            }
            if with_decoded:
                columns["decoded"] = vocab_broadcast.value.decode(columns["ids"])
            yield pa.record_batch(columns)

        input_df = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
        )
        schema = "doc_id long, ids array<int>" + (
            ", decoded string" if with_decoded else ""
        )
        return map_in_chunks(input_df, encode_batch, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``doc_id, ids`` rows to ``doc_id, text``, skipping null and unknown token ids."""
        vocab_broadcast = self._vocabulary

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = vocab_broadcast.value.decode(batch["ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

        input_df = encoded.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
        )
        return input_df.mapInArrow(decode_batches, "doc_id long, text string")


class Vocabulary:
    """The parsed tokenizer file that tasks use to encode and decode."""

    def __init__(self, description: str):
        spec = json.loads(description)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._folds = bool(spec["normalizer"])
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_to_id = {**model["vocab"], **special_tokens}
        vocab_size = max(token_to_id.values()) + 1
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.merges = MergeRules(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            vocab_size,
        )

        empty_model = {**model, "vocab": {}, "merges": []}
        self._splitter = Tokenizer.from_str(json.dumps({**spec, "model": empty_model}))
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_letters = {
            content: chr(_FIRST_SPECIAL_LETTER + i)
            for i, content in enumerate(special_tokens)
        }

        # Base token id per code point: row 0 for inside a word, row 1 for the end of a word.
        self._symbols = np.full((2, _FIRST_SPECIAL_LETTER + len(special_tokens)), -1)
        suffix = model.get("end_of_word_suffix") or ""
        char_to_byte = build_byte_alphabet()
        for char in char_to_byte:
            self._symbols[:, ord(char)] = token_to_id[char], token_to_id[char + suffix]
        self._symbols[:, _FIRST_SPECIAL_LETTER:] = list(special_tokens.values())
        self._letter_of_byte = np.array(
            [ord(x) for x in sorted(char_to_byte, key=char_to_byte.get)]
        )

        # Without a decoder, the library joins the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        token_bytes: list[bytes | None] = [None] * (vocab_size + 1)
        for token, token_id in token_to_id.items():
            is_byte_level = spec["decoder"] and all(
                char in char_to_byte for char in token
            )
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = to_byte_buffers(texts)
        split_points = _find_safe_split_points(data, offsets)
        segments = from_byte_buffers(data, split_points).dictionary_encode()
        distinct = segments.dictionary.view(pa.string())
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        non_plain = distinct.filter(~is_plain)
        plain = distinct.filter(is_plain)
        encoded = pa.concat_arrays(
            [self._encode_others(non_plain), self._encode_plain(plain)]
        )
        encoded_indices = (
            np.where(
                is_plain, len(non_plain) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        ids_by_segment = encoded.take(encoded_indices[segments.indices.to_numpy()])
        return _concat_list_groups(
            ids_by_segment, np.searchsorted(split_points, offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = list_array(token_bytes.drop_null(), np.diff(offsets))
        joined = pc.binary_join(token_lists, pa.scalar(self._separator)).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_plain(self, segments: pa.Array) -> pa.ListArray:
        words = (
            pc.ascii_lower(pc.ascii_ltrim(segments, " ")) if self._folds else segments
        )
        data, offsets = to_byte_buffers(words)
        return self._encode_words(self._letter_of_byte[data], np.diff(offsets))

    def _encode_others(self, segments: pa.Array) -> pa.ListArray:
        normalize = self._splitter.normalizer.normalize_str if self._folds else str
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        words, segment_offsets = [], [0]
        for segment in segments.view(pa.binary()).to_pylist():
            for part in self._specials.split(segment.decode(errors="replace")):
                if part in self._special_letters:
                    words.append(self._special_letters[part])
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            segment_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids_by_word = self._encode_words(
            code_points, np.fromiter(map(len, words), np.int64)
        )
        return _concat_list_groups(ids_by_word, np.array(segment_offsets))

    def _encode_words(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        is_word_end = (concat_ranges(1 - lengths, lengths) == 0).astype(np.intp)
        tokens, n_tokens = self.merges.encode(
            self._symbols[is_word_end, code_points], lengths
        )
        return list_array(tokens.astype(np.int32), n_tokens)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no word spans.

    These are text boundaries, starts of whitespace runs, and punctuation after a lowercase letter.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    is_whitespace = is_space(data)
    is_split_point[1:-1] = _IS_PUNCTUATION[data[1:]] & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    run_starts = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    # The previous character may itself be whitespace if its UTF-8 lead byte is C2, E1, E2 or E3.
    lead_of_2 = data[np.maximum(run_starts - 2, 0)]
    lead_of_3 = data[np.maximum(run_starts - 3, 0)]
    is_split_point[run_starts] = (lead_of_2 != 0xC2) & (
        (lead_of_3 < 0xE1) | (lead_of_3 > 0xE3)
    )
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


def _concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``group_offsets`` into one list per group."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible bytes keep their code point; the rest use U+0100 onward."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(b): b for b in visible} | {
        chr(0x100 + i): b for i, b in enumerate(remapped)
    }


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizers = spec["normalizer"] and spec["normalizer"].get("normalizers", [])
    supported_configs = [
        (None, [], True),
        (_LOWERCASE_NORMALIZERS, [_WORD_SPLIT_CONFIG], False),
    ]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ["single_word", "lstrip", "rstrip"] + [
        "normalized"
    ] * bool(normalizers)
    if (
        model.get("type", "BPE") != "BPE"
        or (byte_level.get("type"), byte_level.get("add_prefix_space"))
        != ("ByteLevel", False)
        or (normalizers, splits, byte_level.get("use_regex", True))
        not in supported_configs
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in added_tokens
            for option in unsupported_token_options
        )
        or any(
            len(_find_safe_split_points(*to_byte_buffers(pa.array([token["content"]]))))
            > 2
            for token in added_tokens
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
