"""DuckDB reference queries that the tests use to verify the incremental jobs."""

from cinestrata.plans.sql import (
    VALID_RECORDS,
    INGESTED_RECORDS,
    NAME_OCCURRENCES,
    RAW_RECORDS,
    mean_rating,
)
from cinestrata.tables import DIMENSIONS

_DEDUPLICATED_FILMS = f"""{VALID_RECORDS},
films AS (
  SELECT * EXCLUDE (id) FROM accepted WHERE title IS NOT NULL AND released_year IS NOT NULL
  QUALIFY record_pos = max(record_pos) OVER (PARTITION BY title, released_year)
)"""

_FILMS = f"{RAW_RECORDS}, {_DEDUPLICATED_FILMS}"


def _latest(column: str, condition: str = "true") -> str:
    """Build SQL for title ``m``'s latest non-null reading, falling back to its stored value."""
    return f"""coalesce((
      SELECT last(r.{column} ORDER BY fetched_at, reading_id) FROM rank_readings r
      WHERE media_id = m.id AND fetched_at IS NOT NULL AND r.{column} IS NOT NULL AND {condition}
    ), m.{column})"""


def _bridge_sync(dimension: str) -> str:
    return f"""
    WITH {_FILMS}, {NAME_OCCURRENCES},
    matched AS (
      SELECT id AS media_id, record_pos FROM stored_media JOIN films USING (title, released_year)
    ),
    wanted AS (
      SELECT media_id, name AS {dimension} FROM matched JOIN mentions USING (record_pos)
      WHERE dimension = '{dimension}'
    ),
    held AS (
      SELECT media_id, {dimension} FROM matched JOIN stored_media_{dimension}s USING (media_id)
      JOIN stored_{dimension}s ON id = {dimension}_id
    )
    SELECT *, 'insert' AS change_kind FROM (FROM wanted EXCEPT FROM held)
    UNION ALL SELECT *, 'delete' FROM (FROM held EXCEPT FROM wanted)
    """


def _merged_links(dimension: str) -> str:
    return f"""(
      SELECT DISTINCT id, name AS {dimension} FROM merged JOIN mentions USING (record_pos)
      WHERE dimension = '{dimension}'
      UNION ALL
      SELECT media_id, {dimension} FROM (SELECT DISTINCT * FROM stored_media_{dimension}s)
      LEFT JOIN stored_{dimension}s ON id = {dimension}_id
      WHERE media_id IN (SELECT id FROM merged WHERE origin = 'kept')
    )"""


_DIFFERENCES = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in ("user_rating", "meta_score", "no_of_votes", "gross_revenue_usd")
)

CATALOG_DIFF = f"""
WITH {_FILMS},
held AS (
  SELECT * FROM stored_media WHERE title IS NOT NULL AND released_year IS NOT NULL
  QUALIFY id = min(id) OVER (PARTITION BY title, released_year)
)
SELECT title, released_year,
  CASE WHEN id IS NULL THEN 'added' WHEN record_pos IS NULL THEN 'dropped'
    WHEN concat_ws(',', {_DIFFERENCES}) = '' THEN 'same' ELSE 'changed' END AS verdict,
  id AS media_id, record_pos,
  if(verdict = 'changed', concat_ws(',', {_DIFFERENCES}), NULL) AS changed_columns,
  CAST(o.list_rank AS BIGINT) - n.list_rank AS rank_gain
FROM held o FULL JOIN films n USING (title, released_year)
"""

_STORED_MEMBERS = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, id, {dimension} AS name FROM stored_{dimension}s"
    for dimension in DIMENSIONS
)

DIMENSION_MERGE = f"""
WITH {RAW_RECORDS}, {NAME_OCCURRENCES}, held AS ({_STORED_MEMBERS})
SELECT *, false AS is_new FROM held
UNION ALL
SELECT dimension,
  (SELECT coalesce(max(id), 0) FROM held h WHERE h.dimension = m.dimension)
    + row_number() OVER (PARTITION BY dimension ORDER BY min([slot, record_pos, item])),
  name, true
FROM mentions m ANTI JOIN held USING (dimension, name) GROUP BY dimension, name
"""

_MERGED = """
merged AS (
  SELECT m.id, f.*, 'matched' AS origin
  FROM stored_media m JOIN films f ON f.title = m.title AND f.released_year = m.released_year
  UNION ALL BY NAME
  SELECT (SELECT coalesce(max(id), 0) FROM stored_media) + row_number() OVER (ORDER BY record_pos)
    AS id, *, 'inserted' AS origin
  FROM films ANTI JOIN stored_media USING (title, released_year)
  UNION ALL BY NAME
  SELECT m.*, certificate, director, 'kept' AS origin
  FROM stored_media m ANTI JOIN films USING (title, released_year)
  LEFT JOIN stored_certificates c ON c.id = certificate_id
  LEFT JOIN stored_directors d ON d.id = director_id
)"""

FACT_UPSERT = f"""
WITH {_FILMS}, {_MERGED}
SELECT id, list_rank, title, released_year, poster_link, certificate, runtime_minutes, user_rating,
  overview, meta_score, director, no_of_votes, gross_revenue_usd, origin
FROM merged
"""

INCREMENTAL_REFRESH = f"""
WITH {INGESTED_RECORDS}, {_DEDUPLICATED_FILMS}, {_MERGED}, {NAME_OCCURRENCES}
SELECT id, list_rank, title, released_year, poster_link, certificate, runtime_minutes, g.genre,
  user_rating, overview, meta_score, director, star, no_of_votes, gross_revenue_usd,
  median(gross_revenue_usd) OVER () AS median_gross_revenue_usd,
  gross_revenue_usd IS NOT NULL AS gross_given
FROM merged
LEFT JOIN {_merged_links("genre")} g USING (id)
LEFT JOIN {_merged_links("star")} s USING (id)
"""

STAR_BRIDGE_SYNC = _bridge_sync("star")

GENRE_BRIDGE_SYNC = _bridge_sync("genre")

READINGS_MERGE = f"""
SELECT id, {_latest("list_rank")} AS list_rank, {_latest("user_rating")} AS user_rating,
  {_latest("no_of_votes")} AS no_of_votes,
  (SELECT count(DISTINCT reading_id) FROM rank_readings
    WHERE media_id = m.id AND fetched_at IS NOT NULL) AS readings,
  (SELECT max(fetched_at) FROM rank_readings WHERE media_id = m.id) AS refreshed_at
FROM stored_media m
"""

RATING_HISTORY = """
WITH points AS (
  SELECT media_id, fetched_at, arg_max(user_rating, reading_id) AS user_rating FROM rank_readings
  WHERE media_id IS NOT NULL AND fetched_at IS NOT NULL AND user_rating IS NOT NULL GROUP BY 1, 2
),
marked AS (
  SELECT *, user_rating IS DISTINCT FROM
    lag(user_rating) OVER (PARTITION BY media_id ORDER BY fetched_at) AS opens
  FROM points
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY media_id ORDER BY fetched_at) AS version_no
  FROM marked
)
SELECT media_id, version_no, user_rating, min(fetched_at) AS valid_from,
  lead(min(fetched_at)) OVER (PARTITION BY media_id ORDER BY version_no) AS valid_to,
  valid_to IS NULL AS is_current, count(*) AS readings
FROM numbered GROUP BY 1, 2, 3
"""

DIRECTOR_METRICS_UPDATE = f"""
SELECT director_id, {mean_rating("user_rating")} AS old_mean_rating,
  {mean_rating("new_rating")} AS new_mean_rating,
  count(*) FILTER (user_rating IS DISTINCT FROM new_rating) AS titles_changed
FROM (SELECT director_id, user_rating, {_latest("user_rating")} AS new_rating FROM stored_media m)
WHERE director_id IN (SELECT id FROM stored_directors)
GROUP BY 1
"""

MART_PARTITION_REFRESH = f"""
WITH titles AS (
  SELECT released_year, {_latest("no_of_votes")} AS votes,
    {_latest("no_of_votes", "load_id < (SELECT max(load_id) FROM rank_readings)")} AS votes_before,
    greatest(1, (SELECT count(*) FROM stored_media_genres WHERE media_id = m.id))
      * greatest(1, (SELECT count(*) FROM stored_media_stars WHERE media_id = m.id)) AS own_rows
  FROM stored_media m
)
SELECT released_year, CAST(sum(own_rows) AS BIGINT) AS mart_rows, count(*) AS titles,
  CAST(sum(votes) AS BIGINT) AS total_votes,
  bool_or(votes IS DISTINCT FROM votes_before) AS rewritten
FROM titles GROUP BY 1
"""

SILVER_REPAIR = """
WITH kept AS (
  SELECT id AS media_id, if(title IS NULL OR released_year IS NULL, id,
    min(id) OVER (PARTITION BY title, released_year)) AS kept_id
  FROM stored_media
)
SELECT 'silver' AS layer, 'ranked_media' AS table_name, count(DISTINCT kept_id) AS row_count
FROM kept
UNION ALL SELECT 'silver', 'media_genres', count(DISTINCT (kept_id, id))
FROM kept JOIN stored_media_genres USING (media_id) JOIN stored_genres ON id = genre_id
UNION ALL SELECT 'silver', 'media_stars', count(DISTINCT (kept_id, id))
FROM kept JOIN stored_media_stars USING (media_id) JOIN stored_stars ON id = star_id
"""
