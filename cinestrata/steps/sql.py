"""DuckDB SQL equivalents of the step queries, used as reference implementations in tests."""

from cinestrata.plans.sql import (
    VALID_RECORDS,
    BRONZE_INGEST,
    GOLD_FLAT_MART,
    GOLD_GENRE_METRICS,
    DIMENSION_MEMBERS,
    NAME_OCCURRENCES,
    FIELD_ERRORS,
    RATING,
    RAW_RECORDS,
    mean_int,
    mean_rating,
    number,
)
from cinestrata.quality.sql import BRONZE_PROFILE


def _parse_field_sql(field: str, value_expr: str | None = None) -> str:
    value_expr = value_expr or f"TRY_CAST({number(field)} AS INT)"
    return f"""
    WITH {RAW_RECORDS}, {FIELD_ERRORS}
    SELECT r.record_pos, {field}, if(problem IS NULL, {value_expr}, NULL) AS parsed, problem
    FROM records r LEFT JOIN problems p ON p.record_pos = r.record_pos AND field_name = '{field}'
    """


def _genre_metrics_sql(measures: str) -> str:
    return f"SELECT genre_id, genre, {measures} FROM ({GOLD_GENRE_METRICS})"


JSON_ENVELOPE_SCAN = f"SELECT * EXCLUDE (record_no) FROM ({BRONZE_INGEST})"

LOAD_TIMESTAMP = """
SELECT response_id, fetched_at, TIMESTAMPTZ '2025-03-11 00:00:00+00' AS loaded_at FROM api_responses
"""

TABLE_SCAN = "SELECT * FROM stored_media"

REPLACE_TABLE = (
    "SELECT * FROM stored_directors WHERE id IN (SELECT director_id FROM stored_media)"
)

TYPED_INSERT = (
    "SELECT * REPLACE (CAST(row_count AS BIGINT) AS row_count) FROM ingestion_log"
)

FLATTEN_RECORDS = f"WITH {RAW_RECORDS} SELECT * FROM records"

PROJECT_RENAME = f"""
WITH {RAW_RECORDS}, {VALID_RECORDS} SELECT record_pos, title, poster_link, overview FROM accepted
"""

DROP_NULLS = f"""
WITH {RAW_RECORDS} SELECT record_pos, certificate FROM records WHERE certificate IS NOT NULL
"""

EQUALITY_FILTER = f"WITH {RAW_RECORDS} SELECT * FROM records WHERE genre = 'Drama'"

PRESENCE_FLAG = (
    "SELECT id, gross_revenue_usd IS NOT NULL AS gross_given FROM stored_media"
)

SPLIT_EXPLODE = f"""
WITH {RAW_RECORDS}, {NAME_OCCURRENCES}
SELECT record_pos, CAST(item - 1 AS INT) AS item, name AS genre
FROM mentions WHERE dimension = 'genre'
"""

UNPIVOT_SLOTS = f"""
WITH {RAW_RECORDS}, {NAME_OCCURRENCES}
SELECT record_pos, slot, name AS star FROM mentions WHERE dimension = 'star'
"""

UNION_COLUMNS = f"SELECT DISTINCT star FROM ({UNPIVOT_SLOTS})"

DISTINCT_VALUES = f"""
WITH {RAW_RECORDS} SELECT DISTINCT director FROM records WHERE director IS NOT NULL
"""

DISTINCT_PAIRS = f"SELECT DISTINCT record_pos, star FROM ({UNPIVOT_SLOTS})"

STRICT_INT = _parse_field_sql("list_rank")

PARSE_LEADING_INT = _parse_field_sql("runtime")

PARSE_GROUPED_INT = _parse_field_sql("gross")

COERCE_INT = _parse_field_sql("meta_score")

COERCE_DECIMAL = _parse_field_sql("user_rating", RATING)

DENSE_ROW_IDS = (
    "SELECT record_pos, row_number() OVER (ORDER BY record_pos) AS id FROM raw_media"
)

FIRST_SEEN_KEYS = f"""
WITH {RAW_RECORDS}, {DIMENSION_MEMBERS} SELECT id, name AS director FROM members WHERE dimension = 'director'
"""

REQUIRE_MATCH = """
SELECT *, media_id IN (SELECT id FROM stored_media) AS matched FROM stored_media_stars
"""

DIMENSION_JOIN = """
SELECT director_id, m.id AS media_id, director
FROM stored_media m LEFT JOIN stored_directors d ON d.id = director_id
"""

BRIDGE_FANOUT_JOIN = """
SELECT id AS media_id, genre_id, star_id FROM stored_media
LEFT JOIN stored_media_genres g ON g.media_id = id LEFT JOIN stored_media_stars s ON s.media_id = id
"""

ROW_COUNT = "SELECT count(*) AS row_count FROM raw_media"

ROUND_TO_INT = f"""
SELECT director_id, avg(meta_score) AS exact, {mean_int("meta_score")} AS rounded
FROM stored_media GROUP BY 1
"""

GROUP_MEAN_INT = f"""
SELECT director_id, {mean_int("runtime_minutes")} AS mean_runtime_minutes
FROM stored_media GROUP BY 1
"""

GROUP_MEAN_DECIMAL = f"""
SELECT director_id, {mean_rating("user_rating")} AS mean_user_rating FROM stored_media GROUP BY 1
"""

GROUP_SUM = _genre_metrics_sql("total_gross_revenue_usd, total_votes")

GROUP_COUNT = _genre_metrics_sql(
    "CAST(genre_count_in_dataset AS BIGINT) AS genre_count_in_dataset"
)

GROUP_MEDIAN_INT = _genre_metrics_sql("median_meta_score")

GROUP_MEDIAN_DECIMAL = _genre_metrics_sql("median_user_rating")

GLOBAL_MEDIAN = f"""
SELECT id, gross_revenue_usd, median(gross_revenue_usd) OVER () AS title_median,
  (SELECT median(gross_revenue_usd) FROM ({GOLD_FLAT_MART})) AS mart_median
FROM stored_media
"""

REPEATED_VALUES = f"""
WITH {RAW_RECORDS}
SELECT record_pos, poster_link, row_number() OVER same AS occurrence,
  min(record_pos) OVER same AS first_pos
FROM records
WINDOW same AS (PARTITION BY poster_link ORDER BY record_pos)
QUALIFY occurrence > 1
"""

SORT_ASC = """
SELECT id, list_rank, row_number() OVER (ORDER BY list_rank NULLS LAST, id) AS place
FROM stored_media
"""

SORT_DESC = """
SELECT id, user_rating, gross_revenue_usd, row_number() OVER (
  ORDER BY user_rating DESC NULLS LAST, gross_revenue_usd DESC NULLS LAST, id
) AS place
FROM stored_media
"""

HEAD = "SELECT * FROM stored_media ORDER BY id LIMIT 3"

COLUMN_INFO = """
WITH described AS (
  SELECT column_name, CAST(row_number() OVER () - 1 AS INT) AS ordinal,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
      ELSE lower(column_type) END AS data_type
  FROM (DESCRIBE stored_media)
),
counted AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_media) ON COLUMNS(*)
  INTO NAME column_name VALUE non_null_count
)
SELECT column_name, ordinal, data_type, (SELECT count(*) FROM stored_media) AS total_rows,
  non_null_count, (SELECT count(*) FROM stored_media) - non_null_count AS null_count
FROM described JOIN counted USING (column_name)
"""

NULL_COUNTS = f"SELECT column_name, null_count FROM ({BRONZE_PROFILE})"

CHECK_FOREIGN_KEY = """
SELECT media_id, count(*) AS "rows" FROM rank_readings
WHERE media_id IS NOT NULL AND media_id NOT IN (SELECT id FROM stored_media) GROUP BY 1
"""

CHECK_TYPE_RANGE = f"""
WITH {RAW_RECORDS}, {FIELD_ERRORS}
SELECT record_pos,
  CASE field_name WHEN 'runtime' THEN 'runtime_minutes' WHEN 'gross' THEN 'gross_revenue_usd'
    ELSE field_name END AS column_name,
  if(field_name = 'user_rating', 'decimal(2,1)', 'int') AS data_type, raw_value
FROM problems WHERE problem = 'range'
"""
