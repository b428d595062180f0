"""Reference implementation of the vote forecast in DuckDB SQL, used by the tests."""

VOTE_FORECAST = """
WITH points AS (
  SELECT *, (epoch_us(fetched_at) - max(epoch_us(fetched_at)) OVER (PARTITION BY media_id))
    / 86400000000 AS x
  FROM (SELECT DISTINCT * FROM rank_readings)
  WHERE media_id IS NOT NULL AND fetched_at IS NOT NULL AND no_of_votes > 0
)
SELECT media_id, count(*) AS readings, max(fetched_at) AS last_at,
  regr_slope(no_of_votes, x) AS votes_per_day,
  regr_intercept(no_of_votes, x) + 7 * votes_per_day AS forecast_votes
FROM points GROUP BY 1
HAVING count(DISTINCT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) >= 3
"""
