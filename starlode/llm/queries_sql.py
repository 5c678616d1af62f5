"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

import string

_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_documents
), scores AS (
    SELECT item_id, doc_id, sum(
        w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def _assign_clusters_cte(step: int) -> str:
    return f"""assigned{step} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((v.x - e.x) * (v.x - e.x))::BIGINT AS distance
    FROM components v JOIN entries{step} e USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""


def _update_centroids_cte(step: int) -> str:
    return f"""entries{step + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, x) AS x
    FROM entries{step} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN assigned{step} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""


VECTOR_CODES = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS number FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, number, place * 8 // len(embedding) AS part, place,
           floor(4096 * embedding[place + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS place FROM kept)
), entries0 AS (
    SELECT part, number AS entry, place, x FROM components WHERE number < 16
), {", ".join(f"{_assign_clusters_cte(step)}, {_update_centroids_cte(step)}" for step in range(6))}, {_assign_clusters_cte(6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(x, ',' ORDER BY part, entry, place)) FROM entries6)
           AS codebooks_sha256
FROM assigned6 JOIN kept USING (vec_id) GROUP BY vec_id, label
"""
