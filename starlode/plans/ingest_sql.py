"""DuckDB SQL reference implementations of the ingest queries."""

# DuckDB's parser also accepts trailing commas, NaN and Infinity, which are not valid JSON.
_PARSED_JSON_LINES = r"""(
    SELECT *, CASE WHEN json_valid(raw_line) AND starts_with(ltrim(raw_line, ' ' || chr(9)), '{')
                    AND NOT regexp_matches(regexp_replace(raw_line, '"([^"\\]|\\.)*"', '0', 'g'),
                                           '(?i),\s*[}\]]|nan|inf')
                   THEN raw_line END AS object
    FROM json_lines
)"""
_JSON_TEXT_TYPES = "('VARCHAR', 'NULL')"
_JSON_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')"


def _classify_json_sql(feed: str, field: str, allowed_types: str) -> str:
    return f"""(
    SELECT *, CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
                   WHEN object IS NOT NULL
                    AND coalesce(json_type(object, '$.asin'), 'NULL') IN {_JSON_TEXT_TYPES}
                    AND coalesce(json_type(object, '$.{field}'), 'NULL') IN {allowed_types} THEN 'ok'
                   ELSE 'bad' END AS status,
           CASE WHEN status = 'ok' THEN object END AS accepted
    FROM {_PARSED_JSON_LINES} WHERE feed = '{feed}'
)"""


def _parse_integer_sql(position: int, data_type: str) -> str:
    field = f"parts[{position}]"
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), TRY_CAST({field} AS {data_type}), NULL)"


_RATING_LINES = f"""(
    SELECT *, CASE WHEN raw_line = header THEN 'header'
                   WHEN len(parts) = if(feed = 'ratings', 4, 3)
                    AND {_parse_integer_sql(1, "BIGINT")} IS NOT NULL
                    AND {_parse_integer_sql(2, "BIGINT")} IS NOT NULL
                    AND {_parse_integer_sql(3, "INTEGER")} IS NOT NULL THEN 'ok'
                   ELSE 'bad' END AS status
    FROM (SELECT *, string_split(raw_line, ',') AS parts,
                 max(raw_line) FILTER (line_no = 1) OVER (PARTITION BY feed, file_name) AS header
          FROM csv_lines WHERE feed IN ('ratings', 'holdout'))
)"""
_RATING_COLUMNS = f"""file_name, line_no, status,
       if(status = 'ok', {_parse_integer_sql(1, "BIGINT")}, NULL) AS user_id,
       if(status = 'ok', {_parse_integer_sql(2, "BIGINT")}, NULL) AS item_id,
       if(status = 'ok', {_parse_integer_sql(3, "INTEGER")}, NULL) AS rating"""

INGEST_REVIEW_JSON = f"""
SELECT file_name, line_no, status, accepted ->> '$.asin' AS asin,
       (accepted ->> '$.overall')::DOUBLE AS overall
FROM {_classify_json_sql("reviews", "overall", _JSON_NUMBER_TYPES)}
"""

INGEST_METADATA_JSON = f"""
SELECT file_name, line_no, status, accepted ->> '$.asin' AS asin, accepted ->> '$.brand' AS brand,
       coalesce(brand NOT IN ('', 'null'), false) AS usable
FROM {_classify_json_sql("metadata", "brand", _JSON_TEXT_TYPES)}
"""

# DuckDB types integers wider than 64 bits as DOUBLE, but preserves their digits when cast to text.
INFER_JSON_SCHEMA = f"""
WITH counted AS (
    SELECT feed, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN regexp_full_match(field.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                ELSE lower(field.type) END AS json_type,
           count(*) AS n_lines
    FROM {_PARSED_JSON_LINES} line, json_each(line.object) field
    GROUP BY ALL
), merged AS (
    SELECT feed, field_name, list(json_type ORDER BY json_type) FILTER (json_type != 'null') AS seen
    FROM counted GROUP BY ALL
)
SELECT feed, field_name, json_type, n_lines,
       CASE WHEN len(seen) = 1 THEN seen[1]
            WHEN seen = ['double', 'integer'] THEN 'double' ELSE 'string' END AS merged_type
FROM counted JOIN merged USING (feed, field_name)
"""

INGEST_INTERACTION_CSV = """
SELECT file_name, line_no,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN len(parts) >= 3 AND parts[1] != '' AND parts[2] != '' THEN 'ok'
            ELSE 'bad' END AS status,
       if(status = 'ok', parts[1], NULL) AS user_id,
       if(status = 'ok', parts[2], NULL) AS item_id
FROM (SELECT *, string_split(raw_line, ',') AS parts FROM csv_lines WHERE feed = 'interactions')
"""

INGEST_RATING_CSV = f"""
SELECT {_RATING_COLUMNS}, if(status = 'ok', {_parse_integer_sql(4, "BIGINT")}, NULL) AS ts
FROM {_RATING_LINES} WHERE feed = 'ratings'
"""

INGEST_HOLDOUT_CSV = (
    f"SELECT {_RATING_COLUMNS} FROM {_RATING_LINES} WHERE feed = 'holdout'"
)

INGEST_PAIR_FILES = f"""
SELECT least(a, b) AS id_a, greatest(a, b) AS id_b, count(*) AS n_lines
FROM (SELECT {_parse_integer_sql(1, "BIGINT")} AS a, {_parse_integer_sql(2, "BIGINT")} AS b
      FROM (SELECT string_split(raw_line, ', ') AS parts FROM csv_lines WHERE feed = 'pairs'))
WHERE a != b
GROUP BY ALL
"""

VALIDATE_RATING_FILES = f"""
SELECT feed, file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_headers,
       count(*) FILTER (status = 'bad') AS n_bad,
       min(line_no) FILTER (status = 'bad') AS first_bad_line,
       n_bad = 0 AS accepted
FROM {_RATING_LINES}
GROUP BY feed, file_name
"""
