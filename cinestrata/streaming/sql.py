"""DuckDB batch queries equivalent to the streaming jobs' final tables, used as test references."""

from cinestrata.plans.sql import BRONZE_INGEST, RAW_GENRE_METRICS

_READINGS = """
readings AS (
  SELECT DISTINCT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day FROM rank_readings
  WHERE media_id IS NOT NULL AND fetched_at IS NOT NULL
)"""

STREAM_BRONZE_INGEST = f"SELECT * EXCLUDE (record_no) FROM ({BRONZE_INGEST})"

STREAM_GENRE_METRICS = f"SELECT * EXCLUDE (genre_id) FROM ({RAW_GENRE_METRICS})"

STREAM_LATEST_READING = f"""
WITH {_READINGS}
SELECT media_id, reading_id, fetched_at, list_rank, user_rating, no_of_votes FROM readings
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY fetched_at DESC, reading_id DESC) = 1
"""

STREAM_DAILY_ACTIVITY = f"""
WITH {_READINGS}
SELECT media_id, fetch_day, count(*) AS readings, min(list_rank) AS best_rank,
  max(list_rank) AS worst_rank, avg(user_rating) AS mean_rating, max(no_of_votes) AS max_votes
FROM readings GROUP BY 1, 2
"""

STREAM_RANK_ALERTS = f"""
WITH {_READINGS},
steps AS (
  SELECT reading_id, media_id, lag(reading_id) OVER in_time AS previous_id,
    CAST(list_rank AS BIGINT) - lag(list_rank) OVER in_time AS rank_change,
    CAST(no_of_votes AS BIGINT) - lag(no_of_votes) OVER in_time AS votes_change
  FROM readings WHERE list_rank IS NOT NULL AND no_of_votes IS NOT NULL
  WINDOW in_time AS (PARTITION BY media_id ORDER BY fetched_at, reading_id)
)
SELECT *, CASE WHEN votes_change >= 0 THEN 'rank_jump' WHEN abs(rank_change) < 50 THEN 'votes_fell'
  ELSE 'both' END AS alert
FROM steps WHERE abs(rank_change) >= 50 OR votes_change < 0
"""

STREAM_GENRE_TREND = f"""
WITH {_READINGS},
spread AS (SELECT *, fetch_day - unnest([0, 1, 2, 3, 4, 5, 6]) AS start_day FROM readings)
SELECT genre_id, CAST(start_day AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start, genre,
  count(*) AS readings, avg(user_rating) AS mean_rating, min(list_rank) AS best_rank
FROM spread JOIN stored_media_genres USING (media_id) JOIN stored_genres ON id = genre_id
GROUP BY 1, 2, 3
"""

STREAM_POLLING_SESSIONS = f"""
WITH {_READINGS},
marked AS (
  SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
    OVER (PARTITION BY media_id ORDER BY fetched_at) > 1800000000 AS opens
  FROM readings
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY media_id ORDER BY fetched_at) AS burst
  FROM marked
)
SELECT media_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS readings,
  CAST(max(list_rank) AS BIGINT) - min(list_rank) AS rank_spread
FROM numbered GROUP BY media_id, burst
"""

STREAM_LOAD_LAG = """
SELECT DISTINCT reading_id, r.load_id, source_name,
  (epoch_us(loaded_at) - epoch_us(fetched_at)) / 1000000 AS lag_seconds,
  CASE WHEN l.load_id IS NULL THEN 'unlogged' WHEN lag_seconds IS NULL THEN 'unknown'
    WHEN lag_seconds < 0 THEN 'early' WHEN lag_seconds > 3600 THEN 'late' ELSE 'on_time' END
    AS timeliness
FROM rank_readings r LEFT JOIN ingestion_log l ON l.load_id = r.load_id
"""
