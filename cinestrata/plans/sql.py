"""The load's results stated a second time in DuckDB SQL, which the tests compare with."""

from cinestrata.sources.inputs import STORED_TABLES
from cinestrata.tables import FIELD_BY_SOURCE_KEY, RAW_FIELDS

INTEGER = "' *[+-]?[0-9]+ *'"
NUMERAL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

# Each numeric field with the text that holds its number and the form that this text must have.
NUMBER_FORMATS = {
    "list_rank": ("list_rank", INTEGER),
    "runtime": ("string_split(runtime, ' ')[1]", INTEGER),
    "gross": ("replace(gross, ',', '')", INTEGER),
    "released_year": ("released_year", NUMERAL),
    "meta_score": ("meta_score", NUMERAL),
    "no_of_votes": ("no_of_votes", NUMERAL),
    "user_rating": ("user_rating", NUMERAL),
}


def mean_int(value: str) -> str:
    return f"CAST(round_even(avg({value}), 0) AS INT)"


def mean_rating(value: str) -> str:
    tenths = f"CAST(sum({value}) * 10 AS BIGINT)"
    nearest = f"(2 * abs({tenths}) + count({value})) // nullif(2 * count({value}), 0)"
    return f"CAST(sign({tenths}) * ({nearest}) * 0.1 AS DECIMAL(2,1))"


def number(field: str, data_type: str = "DOUBLE") -> str:
    text, form = NUMBER_FORMATS[field]
    return f"CASE WHEN regexp_full_match({text}, {form}) THEN TRY_CAST({text} AS {data_type}) END"


RATING = f"TRY_CAST({number('user_rating', 'DECIMAL(38,30)')} AS DECIMAL(2,1))"

RESPONSE_VERDICTS = """
verdicts AS (
  SELECT *, CASE
      WHEN status_code IS NULL OR status_code >= 400 THEN 'http_error'
      WHEN document IS NULL THEN 'not_json'
      WHEN json_type(document, '$.result') IS DISTINCT FROM 'ARRAY'
        OR NOT list_has_all(['OBJECT'], json_type(document, '$.result[*]')) THEN 'no_result'
      WHEN json_array_length(document, '$.result') = 0 THEN 'empty'
      ELSE 'ok' END AS verdict
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)
)"""

ITEMS = f"""{RESPONSE_VERDICTS},
items AS (
  SELECT response_id, unnest(found) AS item,
    CAST(generate_subscripts(found, 1) - 1 AS INT) AS item_index
  FROM (
    SELECT response_id, json_extract(document, '$.result[*]') AS found
    FROM verdicts WHERE verdict = 'ok'
  )
)"""

INGESTED = f"""{ITEMS},
ingested AS (
  SELECT row_number() OVER (ORDER BY response_id, item_index) AS record_no, response_id, item_index,
    {", ".join(f"item ->> '{key}' AS {field}" for key, field in FIELD_BY_SOURCE_KEY.items())}
  FROM items
)"""

RAW_RECORDS = "records AS (SELECT record_pos, payload.* FROM raw_media)"

INGESTED_RECORDS = f"""{INGESTED},
records AS (SELECT record_no AS record_pos, {", ".join(RAW_FIELDS)} FROM ingested)"""

_NUMBER_TEXTS = " UNION ALL ".join(
    f"""SELECT record_pos, '{field}' AS field_name, {field} AS raw_value,
      {number(field)} AS value, {form == NUMERAL} AS lenient FROM records"""
    for field, (_, form) in NUMBER_FORMATS.items()
)

FIELD_ERRORS = f"""
problems AS (
  SELECT record_pos, field_name, raw_value,
    CASE WHEN value IS NULL THEN 'junk'
      WHEN field_name = 'user_rating' THEN CASE WHEN abs(value) >= 9.95 THEN 'range' END
      WHEN value <> floor(value) THEN 'fraction'
      WHEN value NOT BETWEEN -2147483648 AND 2147483647 THEN 'range' END AS problem,
    CASE WHEN value IS NULL AND lenient THEN 'nulled' ELSE 'refused' END AS outcome
  FROM ({_NUMBER_TEXTS})
  WHERE raw_value IS NOT NULL AND problem IS NOT NULL
)"""

VALID_RECORDS = f"""{FIELD_ERRORS},
accepted AS (
  SELECT id, record_pos, series_title AS title, poster_link, certificate, genre, overview, director,
    star1, star2, star3, star4,
    TRY_CAST({number("list_rank")} AS INT) AS list_rank,
    TRY_CAST({number("released_year")} AS INT) AS released_year,
    TRY_CAST({number("runtime")} AS INT) AS runtime_minutes,
    {RATING} AS user_rating,
    TRY_CAST({number("meta_score")} AS INT) AS meta_score,
    TRY_CAST({number("no_of_votes")} AS INT) AS no_of_votes,
    TRY_CAST({number("gross")} AS INT) AS gross_revenue_usd
  FROM (SELECT *, row_number() OVER (ORDER BY record_pos) AS id FROM records)
  WHERE record_pos NOT IN (SELECT record_pos FROM problems WHERE outcome = 'refused')
)"""

NAME_OCCURRENCES = """
mentions AS (
  SELECT * FROM (
    SELECT 'director' AS dimension, director AS name, 0 AS slot, record_pos, 0 AS item FROM records
    UNION ALL SELECT 'certificate', certificate, 0, record_pos, 0 FROM records
    UNION ALL SELECT 'genre', unnest(string_split(genre, ', ')), 0, record_pos,
      generate_subscripts(string_split(genre, ', '), 1) FROM records
    UNION ALL SELECT 'star', unnest([star1, star2, star3, star4]), unnest([1, 2, 3, 4]),
      record_pos, 0 FROM records
  ) WHERE name IS NOT NULL
)"""

DIMENSION_MEMBERS = f"""{NAME_OCCURRENCES},
members AS (
  SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY min([slot, record_pos, item])) AS id, name
  FROM mentions GROUP BY dimension, name
)"""

SILVER = f"""{VALID_RECORDS}, {DIMENSION_MEMBERS},
fact AS (
  SELECT a.id, list_rank, title, released_year, poster_link, c.id AS certificate_id,
    runtime_minutes, user_rating, overview, meta_score, d.id AS director_id, no_of_votes,
    gross_revenue_usd
  FROM accepted a
  LEFT JOIN members c ON c.dimension = 'certificate' AND c.name = a.certificate
  LEFT JOIN members d ON d.dimension = 'director' AND d.name = a.director
),
bridges AS (
  SELECT DISTINCT dimension AS bridge, a.id AS media_id, members.id AS member_id
  FROM accepted a JOIN mentions USING (record_pos) JOIN members USING (dimension, name)
  WHERE dimension IN ('genre', 'star')
)"""

DIRECTOR_MEANS = f"""
  {mean_int("gross_revenue_usd")} AS mean_gross_revenue_usd,
  {mean_rating("user_rating")} AS mean_user_rating,
  {mean_int("meta_score")} AS mean_meta_score"""

GENRE_MEASURES = f"""
  {mean_int("runtime_minutes")} AS mean_runtime_minutes,
  CAST(sum(gross_revenue_usd) AS BIGINT) AS total_gross_revenue_usd,
  CAST(trunc(median(CAST(user_rating * 10 AS INT))) / 10 AS DECIMAL(2,1)) AS median_user_rating,
  CAST(round_even(median(meta_score), 0) AS INT) AS median_meta_score,
  CAST(sum(no_of_votes) AS BIGINT) AS total_votes"""

FULL_REFRESH = f"""
WITH {INGESTED_RECORDS}, {SILVER}
SELECT 'bronze' AS layer, 'raw_ranked_media_data' AS table_name, count(*) AS row_count FROM records
UNION ALL SELECT 'bronze', 'ingestion_metadata', count(*) + 1 FROM ingestion_log
UNION ALL SELECT 'silver', kind || 's', count(id)
  FROM unnest(['director', 'certificate', 'star', 'genre']) AS kinds(kind)
  LEFT JOIN members ON dimension = kind GROUP BY kind
UNION ALL SELECT 'silver', 'ranked_media', count(*) FROM fact
UNION ALL SELECT 'silver', 'media_stars', count(*) FROM bridges WHERE bridge = 'star'
UNION ALL SELECT 'silver', 'media_genres', count(*) FROM bridges WHERE bridge = 'genre'
UNION ALL SELECT 'gold', 'media_flat_mart', count(*) FROM fact
  LEFT JOIN bridges g ON g.media_id = id AND g.bridge = 'genre'
  LEFT JOIN bridges s ON s.media_id = id AND s.bridge = 'star'
UNION ALL SELECT 'gold', 'directors', count(*) FROM members WHERE dimension = 'director'
UNION ALL SELECT 'gold', 'director_metrics', count(DISTINCT director_id) FROM fact
UNION ALL SELECT 'gold', 'genre_metrics', count(DISTINCT member_id) FROM bridges
  WHERE bridge = 'genre'
"""

REFRESH_RESTART = f"""
WITH {INGESTED_RECORDS}, {SILVER}
SELECT director_id, name AS director, {DIRECTOR_MEANS},
  (SELECT count(*) + 1 FROM ingestion_log) AS audit_rows
FROM fact JOIN members ON dimension = 'director' AND members.id = director_id
GROUP BY director_id, name
"""

BRONZE_INGEST = f"WITH {INGESTED} SELECT * FROM ingested"

INGESTION_AUDIT = f"""
WITH {ITEMS}
SELECT * FROM ingestion_log
UNION ALL
SELECT coalesce(max(load_id), 0) + 1, 'ranking api', TIMESTAMPTZ '2025-03-11 00:00:00+00',
  (SELECT CAST(count(*) AS INT) FROM items)
FROM ingestion_log
"""

SILVER_DIMENSIONS = f"WITH {RAW_RECORDS}, {DIMENSION_MEMBERS} SELECT * FROM members"

SILVER_FACT = f"WITH {RAW_RECORDS}, {SILVER} SELECT * FROM fact"

SILVER_BRIDGES = f"WITH {RAW_RECORDS}, {SILVER} SELECT * FROM bridges"

GOLD_FLAT_MART = """
SELECT m.id, list_rank, title, released_year, poster_link, certificate, runtime_minutes, genre,
  user_rating, overview, meta_score, director, star, no_of_votes, gross_revenue_usd,
  median(gross_revenue_usd) OVER () AS median_gross_revenue_usd,
  gross_revenue_usd IS NOT NULL AS gross_given
FROM stored_media m
LEFT JOIN stored_certificates c ON c.id = certificate_id
LEFT JOIN stored_directors d ON d.id = director_id
LEFT JOIN stored_media_genres mg ON mg.media_id = m.id
LEFT JOIN stored_genres g ON g.id = genre_id
LEFT JOIN stored_media_stars ms ON ms.media_id = m.id
LEFT JOIN stored_stars s ON s.id = star_id
"""

GOLD_DIRECTOR_METRICS = f"""
SELECT director_id, {DIRECTOR_MEANS}
FROM stored_media WHERE director_id IN (SELECT id FROM stored_directors)
GROUP BY director_id
"""

GOLD_GENRE_METRICS = f"""
SELECT genre_id, genre, {GENRE_MEASURES}, CAST(count(genre) AS INT) AS genre_count_in_dataset
FROM stored_media m JOIN stored_media_genres ON media_id = m.id
LEFT JOIN stored_genres g ON g.id = genre_id
GROUP BY genre_id, genre
"""

CHECKED_LOAD = f"""
WITH candidates AS (
  SELECT 'media_flat_mart' AS table_name, 'mart' AS stage, count(*) AS candidate_rows,
    0 AS violations
  FROM ({GOLD_FLAT_MART})
  UNION ALL SELECT 'directors', 'director', count(*), 0 FROM stored_directors
  UNION ALL SELECT 'director_metrics', 'director', count(*), count(*) - count(id)
  FROM (SELECT DISTINCT director_id FROM stored_media)
  LEFT JOIN stored_directors ON id = director_id
  UNION ALL SELECT 'genre_metrics', 'genre', count(*), count(*) - count(genre_id)
  FROM (SELECT DISTINCT genre_id FROM stored_media LEFT JOIN stored_media_genres ON media_id = id)
)
SELECT *, sum(violations) OVER (PARTITION BY stage) = 0 AS published FROM candidates
"""

RAW_GENRE_METRICS = f"""
WITH {RAW_RECORDS}, {SILVER}
SELECT member_id AS genre_id, name AS genre, {GENRE_MEASURES},
  CAST(count(*) AS INT) AS genre_count_in_dataset
FROM fact JOIN bridges ON bridge = 'genre' AND media_id = fact.id
JOIN members ON dimension = 'genre' AND members.id = member_id
GROUP BY member_id, name
"""

CATALOG_JSON_EXPORT = """
WITH genre_lists AS (
  SELECT media_id, string_agg(genre, '|' ORDER BY id) AS joined, count(*) AS length
  FROM stored_media_genres JOIN stored_genres ON id = genre_id GROUP BY 1
),
star_lists AS (
  SELECT media_id, string_agg(star, '|' ORDER BY id) AS joined, count(*) AS length
  FROM stored_media_stars JOIN stored_stars ON id = star_id GROUP BY 1
)
SELECT m.id, title, released_year, user_rating, overview, gross_revenue_usd, certificate, director,
  coalesce(g.joined, '') AS genres, coalesce(s.joined, '') AS stars,
  CAST(coalesce(g.length, 0) AS INT) AS genre_count,
  CAST(coalesce(s.length, 0) AS INT) AS star_count
FROM stored_media m
LEFT JOIN stored_certificates c ON c.id = certificate_id
LEFT JOIN stored_directors d ON d.id = director_id
LEFT JOIN genre_lists g ON g.media_id = m.id
LEFT JOIN star_lists s ON s.media_id = m.id
"""

RESPONSE_MEMBERS = f"""
WITH {RESPONSE_VERDICTS}
SELECT response_id, member.key AS member_name,
  CASE WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
    WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
  member.value ->> '$' AS member_value,
  CAST(if(verdict = 'ok', json_array_length(document, '$.result'), 0) AS BIGINT) AS raw_rows
FROM verdicts, json_each(document) AS member
WHERE json_type(document) = 'OBJECT' AND member.key <> 'result'
"""

RECORD_LINEAGE = f"""
WITH {INGESTED_RECORDS}, {SILVER}
SELECT record_no, response_id, item_index, id AS media_id,
  (
    SELECT string_agg(field_name, ',' ORDER BY list_position({list(RAW_FIELDS)}, field_name))
    FROM problems WHERE record_pos = record_no AND outcome = 'refused'
  ) AS refused_fields,
  coalesce(genres, 0) AS genre_links, coalesce(stars, 0) AS star_links,
  if(id IS NULL, 0, greatest(1, genres) * greatest(1, stars)) AS mart_rows,
  director_id IS NOT NULL AS in_director_metrics, genre_links > 0 AS in_genre_metrics
FROM ingested LEFT JOIN fact ON id = record_no
LEFT JOIN (
  SELECT media_id AS linked, count(*) FILTER (bridge = 'genre') AS genres,
    count(*) FILTER (bridge = 'star') AS stars
  FROM bridges GROUP BY 1
) ON linked = id
"""

_TABLES_BEFORE = {
    "bronze.raw_ranked_media_data": "raw_media",
    "bronze.ingestion_metadata": "ingestion_log",
    **{str(table): name for table, name in STORED_TABLES.items()},
    "gold.media_flat_mart": f"({GOLD_FLAT_MART})",
    "gold.directors": "stored_directors",
    "gold.director_metrics": f"({GOLD_DIRECTOR_METRICS})",
    "gold.genre_metrics": f"({GOLD_GENRE_METRICS})",
}
_COUNTS_BEFORE = " UNION ALL ".join(
    f"SELECT '{name}' AS sql_name, count(*) AS rows_before FROM {rows}"
    for name, rows in _TABLES_BEFORE.items()
)

WAREHOUSE_SQL_ACCESS = f"""
SELECT sql_name, rows_before, row_count AS rows_after
FROM ({_COUNTS_BEFORE}) JOIN ({FULL_REFRESH}) ON sql_name = layer || '.' || table_name
"""
