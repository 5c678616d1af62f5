"""Rule-based quality filters on length, repetition, and distance from a language profile.

Each text gets a character class histogram and a common word histogram. Both are compared with a
language profile by Jensen-Shannon distance, which ranges from 0 to 1. The first detects all-caps
and symbol-heavy text, the second keyword lists. Everything uses built-in DataFrame functions, and
applying the rules needs no shuffle.
"""

import json
import math
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_prepend,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    median,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starlode.operators.ranking import top_per_key
from starlode.session import create_local_df

# Order matters: the first matching class wins, and unmatched characters form an implicit last class.
CHARACTER_CLASSES = {
    "lower case or caseless": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "space": r"[\x20\x09-\x0D]+",
    "upper case": r"\p{L}+",
    "digit": r"\p{N}+",
    "punctuation of prose": r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，]+""",
}

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_PLAIN_PATTERN = f"[^ {string.ascii_lowercase}]+"
_WINDOW_WORDS = 5
_CLASS_PATTERNS = tuple(CHARACTER_CLASSES.values())
_PROFILE_TYPE = (
    "struct<lang: string, classes: array<double>, at: array<int>, words: array<double>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions over character classes and over common ``words`` plus "other"."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A text fails the base rules if it has fewer than ``min_words`` words, or too many words in
    repeated n-grams. Otherwise it must be within both distance limits of some language profile.
    Histograms of small samples are noisy, so the character check requires ``min_characters``
    characters and the word check ``min_sample`` words, and each limit is widened by the distance
    expected from sampling noise at that length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25
    min_characters: int = 100
    min_sample: int = 30


def fit_language_profiles(
    docs: DataFrame,
    n_words: int = 16,
    rules: QualityRules = QualityRules(),
    min_texts: int = 10,
    max_languages: int = 1000,
) -> list[LanguageProfile]:
    """Fit a profile per ``lang`` from its texts that meet ``min_characters`` and ``min_words``.

    A profile requires ``min_texts`` texts, so a mislabelled low-quality text cannot create one.
    Rarer languages, nulls and languages outside the top ``max_languages`` are pooled under null.

    Class proportions are medians across texts, which makes them robust to outliers. Word
    proportions are computed over all words, without normalization; ties are broken by code point
    order.
    """
    text = col("text")
    has_min_words = text.rlike(
        rf"\A(?:{_WHITESPACE_PATTERN}*+[^\x20\x09-\x0D]++){{{rules.min_words}}}+"
    )
    is_long_enough = has_min_words & (length(text) >= max(rules.min_characters, 1))
    texts = _pool_rare_languages(
        docs.select("lang", "text").where(is_long_enough), min_texts, max_languages
    )

    shares = _evaluate_once(
        _evaluate_once(
            _strip_plain_chars(text), partial(_count_character_classes, text)
        ),
        _to_proportions,
    )
    medians = (
        median(F.round(col("shares")[i], 3)) for i in range(len(_CLASS_PATTERNS) + 1)
    )
    by_language = texts.select("lang", shares.alias("shares")).groupBy("lang")
    language_stats = by_language.agg(F.count("*").alias("n"), *medians).where(
        f"n >= {min_texts}"
    )

    exploded_words = texts.select("lang", explode(_split_words(text)).alias("word"))
    counts = exploded_words.groupBy("lang", "word").count()
    top_words = top_per_key(counts, ["lang"], [desc("count"), "word"], n_words)
    totals = counts.groupBy("lang").agg(
        lit(None).alias("word"), F.sum("count").alias("count")
    )
    counts_by_lang = defaultdict(dict)
    for lang, word, count in top_words.unionByName(totals).collect():
        counts_by_lang[lang][word] = count

    profiles = []
    for lang, _, *class_shares in language_stats.collect():
        word_counts = counts_by_lang[lang]
        total, words = word_counts.pop(None, 1), sorted(word_counts.keys() - {None})
        word_shares = _normalize_distribution(
            [*(word_counts[word] for word in words), total - sum(word_counts.values())]
        )
        profiles.append(
            LanguageProfile(
                lang, _normalize_distribution(class_shares), words, word_shares
            )
        )
    return sorted(
        profiles, key=lambda profile: (profile.lang is not None, profile.lang)
    )


def apply_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, counts, distances and ``kept`` flag.

    ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their code points.
    ``n_symbols``: number of characters in ``#*$%&|<>``.
    ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: number of words covered by 5-grams that occur more than once.
    ``nearest_lang``, ``class_distance``, ``word_distance``: from the best-matching profile. Ties
    are broken by word distance, then class distance, then language name.

    A null or empty text has zero counts and fails the base rules. A distance is null if the text
    is too short for that check. Without profiles, only the base rules apply. Rows are evaluated
    independently, so duplicate rows get the same result and empty input gives empty output. Texts
    are never truncated, so memory use grows with text length.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def compute_metrics(words: Column, not_plain: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(not_plain, lit("[#*$%&|<>]")),
            "n_dup_lines": _evaluate_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        counts_struct = struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        best_match = _best_profile_distances(
            text, words, _count_character_classes(text, not_plain), profiles, rules
        )
        return struct(counts_struct.alias("n"), best_match.alias("fit"))

    # Use a generator so the optimizer does not duplicate the metrics in every derived column.
    metrics = zip_with(
        array(_split_words(text)), array(_strip_plain_chars(text)), compute_metrics
    )
    metrics_df = docs.select("doc_id", inline(metrics))
    base_failed = (
        f"n.n_words < {rules.min_words} "
        f"OR 100 * n.n_repeat_words > {rules.max_repeat_percent} * n.n_words"
    )
    return metrics_df.selectExpr(
        "doc_id",
        "n.*",
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed}) AND coalesce(fit.excess <= 1, true) AS kept",
        "fit.nearest_lang",
        "fit.class_distance",
        "fit.word_distance",
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _pool_rare_languages(
    texts: DataFrame, min_texts: int, max_languages: int
) -> DataFrame:
    """Set ``lang`` to null for languages that do not qualify for their own profile."""
    lang_counts = (
        texts.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .where(f"count >= {min_texts}")
    )
    top_langs = [
        row.lang
        for row in lang_counts.orderBy(desc("count"), "lang").take(max_languages)
    ]
    top_langs_df = broadcast(
        create_local_df(texts.sparkSession, "own string", own=top_langs)
    )
    return texts.join(top_langs_df, expr("lang = own"), "left").selectExpr(
        "own AS lang", "text"
    )


def _best_profile_distances(
    text: Column,
    words: Column,
    class_counts: Column,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Column:
    """Return the distances to the profile whose limits are exceeded least; null without profiles."""
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    word_to_index = {word: i for i, word in enumerate(vocabulary)}
    profile_records = [
        {
            "lang": profile.lang,
            "classes": list(profile.class_shares),
            "at": [word_to_index[word] for word in profile.words],
            "words": list(profile.word_shares),
        }
        for profile in profiles
    ]
    profiles_col = from_json(
        lit(json.dumps(profile_records)), f"array<{_PROFILE_TYPE}>"
    )

    histograms = struct(
        class_counts.alias("classes"),
        _occurrences(words, vocabulary).alias("words"),
        size(words).alias("n_words"),
        length(text).alias("n_characters"),
    )

    def score_profile(stats: Column, profile: Column) -> Column:
        common_word_shares = transform(
            profile["at"], lambda i: stats["words"][i] / stats["n_words"]
        )
        word_shares = _evaluate_once(common_word_shares, _append_remainder)
        class_distance = when(
            stats["n_characters"] >= max(rules.min_characters, 1),
            jensen_shannon_distance(
                _to_proportions(stats["classes"]), profile["classes"]
            ),
        )
        word_distance = when(
            stats["n_words"] >= max(rules.min_sample, 1),
            jensen_shannon_distance(word_shares, profile["words"]),
        )
        class_limit = _adjust_limit_for_sample_size(
            rules.max_class_distance, profile["classes"], stats["n_characters"]
        )
        word_limit = _adjust_limit_for_sample_size(
            rules.max_word_distance, profile["words"], stats["n_words"]
        )
        return _evaluate_once(
            array(class_distance, word_distance),
            lambda distances: struct(
                greatest(
                    distances[0] / class_limit, distances[1] / word_limit, lit(1)
                ).alias("excess"),
                distances[1].alias("word_distance"),
                distances[0].alias("class_distance"),
                when(coalesce(distances[0], distances[1]) >= 0, profile["lang"]).alias(
                    "nearest_lang"
                ),
            ),
        )

    best_match = _evaluate_once(
        histograms,
        lambda stats: array_min(
            transform(profiles_col, lambda x: score_profile(stats, x))
        ),
    )
    return when(lit(bool(profiles)), best_match)


def _adjust_limit_for_sample_size(limit: float, bins: Column, n: Column) -> Column:
    """Widen a limit by adding the expected divergence of ``n`` samples over the bins to its square."""
    return sqrt(limit**2 + (size(bins) - 1) / (8 * math.log(2) * greatest(n, lit(1))))


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _WHITESPACE_PATTERN), "")


def _strip_plain_chars(text: Column) -> Column:
    """Remove spaces and a-z, which dominate many texts and do not need the slower class regexes."""
    return concat_ws("", regexp_extract_all(text, lit(_NON_PLAIN_PATTERN), 0))


def _count_character_classes(text: Column, not_plain: Column) -> Column:
    n_non_space = length(replace(text, lit(" ")))
    plain_counts = _evaluate_once(
        n_non_space, lambda n: array(n - length(not_plain), length(text) - n)
    )
    return zip_with(
        _count_chars_by_pattern(not_plain, _CLASS_PATTERNS),
        plain_counts,
        lambda a, b: coalesce(a + b, a),
    )


def _count_chars_by_pattern(text: Column, patterns: Sequence[str]) -> Column:
    """Count the characters removed by each pattern in order, followed by the number remaining."""
    if not patterns:
        return array(length(text))
    return _evaluate_once(
        regexp_replace(text, patterns[0], ""),
        lambda rest: array_prepend(
            _count_chars_by_pattern(rest, patterns[1:]), length(text) - length(rest)
        ),
    )


def _occurrences(words: Column, vocabulary: list[str]) -> Column:
    """Count the occurrences of each word of a sorted vocabulary.

    The matching words are sorted together with the vocabulary, so each count is a run length
    minus one.
    """
    vocab_matches = F.filter(words, lambda word: word.isin(vocabulary))
    padded = sort_array(concat(vocab_matches, lit(vocabulary).cast("array<string>")))

    def find_run_ends(runs: Column) -> Column:
        ends = transform(
            runs, lambda word, i: when(~word.eqNullSafe(get(runs, i + 1)), i)
        )
        return array_compact(ends)

    def run_ends_to_counts(ends: Column) -> Column:
        return transform(ends, lambda end, i: coalesce(end - get(ends, i - 1) - 1, end))

    return _evaluate_once(_evaluate_once(padded, find_run_ends), run_ends_to_counts)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, which are found by sorting the n-gram hashes."""

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start + offset if offset else start]
            for offset in range(_WINDOW_WORDS)
        ]

    def sort_starts_by_hash(hashes: Column, position_mask: Column) -> Column:
        """Pack each n-gram's start into the low bits of its hash so a numeric sort orders by both."""
        keys = transform(hashes, lambda x, i: x.bitwiseOR(position_mask) - i)
        return transform(
            sort_array(keys), lambda key: position_mask - key.bitwiseAND(position_mask)
        )

    def find_repeated_starts(hashes: Column, starts: Column) -> Column:
        def is_same_ngram(start: Column, other: Column) -> Column:
            same_words = array(*ngram_at(start)) == array(*ngram_at(other))
            return when(hashes[start] == hashes[other], same_words)

        def has_duplicate(start: Column, i: Column) -> Column:
            return is_same_ngram(start, get(starts, i - 1)) | is_same_ngram(
                start, get(starts, i + 1)
            )

        return sort_array(F.filter(starts, has_duplicate))

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return _array_sum(transform(gaps, lambda gap: least(gap, lit(_WINDOW_WORDS))))

    def count_from_hashes(hashes: Column) -> Column:
        position_mask = F.pow(lit(2), ceil(log2(size(hashes) + 1))).cast("long") - 1
        starts = _evaluate_once(
            position_mask, partial(sort_starts_by_hash, hashes)
        ).cast("array<int>")
        n_covered = _evaluate_once(
            _evaluate_once(starts, partial(find_repeated_starts, hashes)),
            count_covered_words,
        )
        return when(_count_duplicates(hashes) > 0, n_covered).otherwise(0)

    all_starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    hashes = transform(all_starts, lambda start: xxhash64(*ngram_at(start)))
    return when(
        size(words) > _WINDOW_WORDS, _evaluate_once(hashes, count_from_hashes)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _to_proportions(counts: Column) -> Column:
    return _evaluate_once(
        _array_sum(counts), lambda total: transform(counts, lambda count: count / total)
    )


def _append_remainder(shares: Column) -> Column:
    return array_append(shares, greatest(1 - _array_sum(shares), lit(0)))


def _normalize_distribution(values: Sequence[float]) -> list[float]:
    return [value / sum(values) if any(values) else 1 / len(values) for value in values]
