"""The quality queries stated a second time in DuckDB SQL, which the tests compare with."""

from cinestrata.plans.sql import (
    VALID_RECORDS,
    ITEMS,
    NAME_OCCURRENCES,
    FIELD_ERRORS,
    RAW_RECORDS,
    RESPONSE_VERDICTS,
    number,
)
from cinestrata.tables import FIELD_BY_SOURCE_KEY, MEASURES, RAW_FIELDS

FIRST_RECORDS = f"WITH {RAW_RECORDS} SELECT * FROM records ORDER BY record_pos LIMIT 3"

TITLE_LOOKUP = f"""
WITH {RAW_RECORDS} SELECT * FROM records WHERE series_title = 'Night Ferry to Ombrelk'
"""

RATING_RANGE_FILTER = f"""
WITH {RAW_RECORDS}
SELECT record_pos, series_title, {number("user_rating")} AS rating
FROM records WHERE rating > 1 AND rating < 11
"""

BRONZE_PROFILE = f"WITH {RAW_RECORDS} " + " UNION ALL ".join(f"""
    SELECT '{field}' AS column_name, {ordinal} AS ordinal, 'string' AS data_type,
      count(*) AS total_rows, count({field}) AS non_null_count,
      count(*) - count({field}) AS null_count, count(DISTINCT {field}) AS distinct_count
    FROM records""" for ordinal, field in enumerate(RAW_FIELDS))

VALUE_COUNTS = f"WITH {RAW_RECORDS} " + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS column_name, {field} AS field_value, count(*) AS records,
      rank() OVER (ORDER BY count(*) DESC) AS place
    FROM records WHERE {field} IS NOT NULL GROUP BY {field}"""
    for field in ("series_title", "certificate", "genre")
)

REPEATED_TITLES = f"""
WITH {RAW_RECORDS}
SELECT record_pos, series_title, row_number() OVER same AS occurrence,
  min(record_pos) OVER same AS first_pos
FROM records
WINDOW same AS (PARTITION BY series_title ORDER BY record_pos)
QUALIFY occurrence > 1
"""

MISSING_PATTERNS = f"""
WITH {RAW_RECORDS}
SELECT concat_ws(',', {", ".join(f"if({f} IS NULL, '{f}', NULL)" for f in RAW_FIELDS)})
    AS missing_fields,
  {" + ".join(f"CAST({f} IS NULL AS INT)" for f in RAW_FIELDS)} AS missing_count,
  count(*) AS records, count(*) / (SELECT count(*) FROM raw_media) AS share,
  min(record_pos) AS first_pos
FROM records GROUP BY 1, 2
"""

STAR_BILLING = f"""
WITH {RAW_RECORDS}, {NAME_OCCURRENCES}
SELECT record_pos, slot, name AS star,
  slot > min(slot) OVER (PARTITION BY record_pos, name) AS is_repeat
FROM mentions WHERE dimension = 'star'
"""

RESPONSE_VALIDATION = f"""
WITH {RESPONSE_VERDICTS}
SELECT response_id, verdict,
  CASE WHEN verdict IN ('ok', 'empty')
    THEN CAST(json_array_length(document, '$.result') AS INT) END AS records,
  CASE WHEN verdict = 'ok'
    THEN nullif(min(response_id) OVER (PARTITION BY verdict, body), response_id) END AS repeat_of
FROM verdicts
"""

RESPONSE_SCHEMA_DRIFT = f"""
WITH {ITEMS},
sent AS (
  SELECT response_id, item,
    unnest(list_distinct(json_keys(item) || {list(FIELD_BY_SOURCE_KEY)})) AS json_key
  FROM items
)
SELECT json_key,
  CASE coalesce(json_type(item, '/' || json_key), 'absent')
    WHEN 'absent' THEN 'absent' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
    ELSE 'number' END AS json_type,
  list_contains({list(FIELD_BY_SOURCE_KEY)}, json_key) AS expected, count(*) AS records,
  min(response_id) AS first_response_id, max(response_id) AS last_response_id
FROM sent GROUP BY 1, 2, 3
"""

CHECK_FIELD_TYPES = f"WITH {RAW_RECORDS}, {FIELD_ERRORS} SELECT * FROM problems"

CHECK_PRIMARY_KEY = f"""
WITH {RAW_RECORDS}
SELECT min(record_pos) AS first_pos, series_title, released_year,
  if(series_title IS NULL OR released_year IS NULL, 'null_in_key', 'repeated') AS problem,
  count(*) AS records
FROM records GROUP BY series_title, released_year
HAVING count(*) > 1 OR problem = 'null_in_key'
"""

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS column_name, {path} AS field_value, count(*) AS occurrences,
      min({row_id}) AS first_id, max({row_id}) AS last_id
    FROM {table} WHERE {path} IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""
    for table, column, path, row_id in (
        ("raw_media", "list_rank", "payload.list_rank", "record_pos"),
        ("raw_media", "poster_link", "payload.poster_link", "record_pos"),
        ("stored_media", "poster_link", "poster_link", "id"),
    )
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}.{key}' AS child_column, {key} AS missing_id, count(*) AS child_rows
    FROM {child} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT id FROM {parent}) GROUP BY 2"""
    for child, key, parent in (
        ("stored_media", "certificate_id", "stored_certificates"),
        ("stored_media", "director_id", "stored_directors"),
        ("stored_media_stars", "media_id", "stored_media"),
        ("stored_media_stars", "star_id", "stored_stars"),
        ("stored_media_genres", "media_id", "stored_media"),
        ("stored_media_genres", "genre_id", "stored_genres"),
    )
)

LOAD_RECONCILIATION = """
SELECT load_id, any_value(row_count) AS logged_rows, count(reading_id) AS delivered_rows,
  count(DISTINCT reading_id) AS readings, readings - logged_rows AS difference,
  CASE WHEN count(l.load_id) = 0 THEN 'unlogged' WHEN logged_rows IS NULL THEN 'no_count'
    WHEN difference < 0 THEN 'short' WHEN difference > 0 THEN 'over' ELSE 'ok' END AS verdict
FROM ingestion_log l FULL JOIN rank_readings USING (load_id)
GROUP BY 1
"""

LOOKUP_OR_NULL = f"""
WITH {RAW_RECORDS}
SELECT record_pos,
  (SELECT if(count(*) = 1, min(id), NULL) FROM stored_certificates c
    WHERE c.certificate = r.certificate) AS certificate_id,
  (SELECT if(count(*) = 1, min(id), NULL) FROM stored_directors d
    WHERE d.director = r.director) AS director_id,
  (SELECT if(count(*) = 1, min(id), NULL) FROM stored_media m
    WHERE m.title = r.series_title) AS media_id
FROM records r
"""

LOOKUP_STRICT = f"""
WITH {RAW_RECORDS}, {NAME_OCCURRENCES},
known AS (
  SELECT 'genre' AS dimension, id, genre AS name FROM stored_genres
  UNION ALL SELECT 'star', id, star FROM stored_stars
)
SELECT DISTINCT record_pos, dimension AS kind, id AS member_id, name
FROM mentions LEFT JOIN known USING (dimension, name)
WHERE dimension IN ('genre', 'star')
QUALIFY bool_and(id IS NOT NULL) OVER (PARTITION BY record_pos)
"""

NAME_VARIANTS = f"""
WITH {RAW_RECORDS}, {NAME_OCCURRENCES},
spellings AS (
  SELECT name AS spelling,
    trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ') AS folded_name,
    count(*) AS mentions
  FROM mentions WHERE dimension IN ('director', 'star') GROUP BY name
)
SELECT *, first_value(spelling) OVER (PARTITION BY folded_name ORDER BY mentions DESC, spelling)
  AS preferred
FROM spellings WHERE folded_name <> ''
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
"""

RANK_GAPS = f"""
WITH {RAW_RECORDS},
ranks AS (SELECT DISTINCT TRY_CAST({number("list_rank")} AS INT) AS held FROM records)
SELECT lag(held, 1, 0) OVER (ORDER BY held) + 1 AS first_rank, held - 1 AS last_rank,
  held - first_rank AS ranks
FROM ranks WHERE held > 0 QUALIFY first_rank < held
"""

EDITION_DRIFT = f"WITH {RAW_RECORDS}, {VALID_RECORDS} " + " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure,
      count(x) FILTER (NOT is_new) AS old_values,
      avg(CAST(x IS NULL AS INT)) FILTER (NOT is_new) AS old_null_share,
      count(x) FILTER (is_new) AS new_values,
      avg(CAST(x IS NULL AS INT)) FILTER (is_new) AS new_null_share, max(abs(gap)) AS ks_distance
    FROM (
      SELECT *,
        count(x) FILTER (is_new) OVER (ORDER BY x) / nullif(count(x) FILTER (is_new) OVER (), 0)
        - count(x) FILTER (NOT is_new) OVER (ORDER BY x)
          / nullif(count(x) FILTER (NOT is_new) OVER (), 0) AS gap
      FROM (
        SELECT {measure} AS x, false AS is_new FROM stored_media
        UNION ALL SELECT {measure}, true FROM accepted
      )
    ) HAVING count(*) > 0""" for measure in MEASURES)
