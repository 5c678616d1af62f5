"""Small synthetic test corpora, including common edge cases."""

import random

import duckdb
import pyarrow as pa

from starlode.llm.corpus import SCHEMAS

COMMON_WORDS = "the of and to a in is that it for was on".split()
SYLLABLES = "ka lo mi ter sun vo ré ül ban dri ño pex gu wa zi".split()

# Covers null, blank and very short texts, non-Latin scripts, unusual whitespace and NUL bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "É é İ ΑΣ x \x1c\x85 é 😀😀 漢字かな",
    "\x00 a\x00 \x00\x00",
    "line\r\nline\r\n\nline\n",
]


def words(rng, n_words):
    def generate_word():
        if rng.random() < 0.3:
            return rng.choices(COMMON_WORDS, [1 / (rank + 1) for rank in range(12)])[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    return [generate_word() for _ in range(n_words)]


def generate_prose(rng, n_words):
    """Generate lines of capitalised sentences with ``n_words`` words in total."""
    remaining, sentences = words(rng, n_words), []
    while remaining:
        size = rng.randint(4, 14)
        sentences.append(
            " ".join(remaining[:size]).capitalize() + "." + rng.choice("   \n")
        )
        remaining = remaining[size:]
    return "".join(sentences).rstrip()


def mutate_text(rng, text, n_changes):
    parts = text.split(" ")
    for _ in range(n_changes):
        parts[rng.randrange(len(parts))] += rng.choice("qxj") + rng.choice("qxj")
    return " ".join(parts)


def generate_corrupted_text(rng, kind, n_words=150):
    """Generate text with one of four types of corruption, selected by ``kind``."""
    clean_words = words(rng, n_words)
    return [
        " ".join(word.upper() + "!!" for word in clean_words),
        " ".join(word + rng.choice("#$%&*") * 3 for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[:6] for _ in range(n_words // 6)),
    ][kind % 4]


def assign_doc_ids(texts, seed=0):
    """Return shuffled ``(doc_id, text)`` rows with positive and negative IDs beyond 32 bits."""
    rows = [((i - 3) * 3_000_000_007, text) for i, text in enumerate(texts)]
    random.Random(seed).shuffle(rows)
    return rows


def documents(spark, rows):
    """Build a documents DataFrame with extra columns that collide with operator-internal names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    colliding_columns = (
        "doc variant row node kept score label lines start n component block".split()
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr(
            "*",
            "if(doc_id % 7 = 0, NULL, 'xx') AS lang",
            "'made up' AS source",
            "bigint(length(text)) AS n_chars",
            *(f"'other' AS {name}" for name in colliding_columns),
        )
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def split(text):
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def tokens(text):
    """Lowercase ASCII letters only, then split on ASCII whitespace."""
    return split((text or "").encode().lower().decode())


def components(sets, threshold_pct):
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard."""
    labels = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if labels[a] != labels[b] and a < b and sets[a] and sets[b]:
                if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
                    sets[a] | sets[b]
                ):
                    new, old = sorted([labels[a], labels[b]])
                    labels = {
                        key: new if label == old else label
                        for key, label in labels.items()
                    }
    return labels


def run_corpus_sql(sql, data_dir):
    """Run a DuckDB query against the tables in a corpus directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
