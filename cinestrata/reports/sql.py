"""The reports stated a second time in DuckDB SQL, which the tests compare with."""

from itertools import combinations

from cinestrata.plans.sql import mean_int, mean_rating
from cinestrata.tables import MEASURES

STAR_CREDITS = """
credits AS (
  SELECT m.*, star_id, star FROM stored_media m
  JOIN stored_media_stars ON media_id = m.id JOIN stored_stars s ON s.id = star_id
)"""

GENRE_TITLES = """
shelved AS (
  SELECT m.*, genre_id, genre FROM stored_media m
  JOIN stored_media_genres ON media_id = m.id JOIN stored_genres g ON g.id = genre_id
)"""

_DECADE = "CAST(floor(released_year / 10) * 10 AS INT)"

_RANKED_READINGS = """
ranked AS (
  SELECT *, CAST(date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS DATE) AS read_in
  FROM rank_readings
  WHERE media_id IS NOT NULL AND fetched_at IS NOT NULL AND list_rank IS NOT NULL
)"""

WEIGHTED_RATING_CHART = f"""
WITH voted AS (SELECT * FROM stored_media WHERE user_rating IS NOT NULL AND no_of_votes > 0),
fractions AS (
  SELECT id, list_rank, CAST(no_of_votes AS HUGEINT) + 25000 AS votes,
    no_of_votes * CAST(user_rating * 10 AS HUGEINT)
      + 25000 * (SELECT CAST({mean_rating("user_rating")} * 10 AS INT) FROM voted) AS points
  FROM voted
)
SELECT id, points / (votes * 10) AS weighted_rating,
  row_number() OVER (ORDER BY points * 100000000000000000000 // votes DESC, id) AS place,
  list_rank - place AS places_gained
FROM fractions
"""

CRITIC_AUDIENCE_GAP = f"""
WITH gaps AS (
  SELECT id, {_DECADE} AS decade, meta_score - CAST(user_rating * 10 AS BIGINT) AS gap
  FROM stored_media WHERE gap IS NOT NULL AND released_year IS NOT NULL
)
SELECT *, avg(gap) OVER (PARTITION BY decade) AS decade_mean_gap,
  cume_dist() OVER (PARTITION BY decade ORDER BY gap) AS gap_share
FROM gaps
"""

GROSS_IMPUTATION = """
WITH levels AS (
  SELECT id, CAST(gross_revenue_usd AS DOUBLE) AS given,
    if(director_id IS NULL, NULL, median(gross_revenue_usd) OVER (PARTITION BY director_id)) AS d,
    if(released_year IS NULL, NULL, median(gross_revenue_usd) OVER (PARTITION BY released_year))
      AS y,
    median(gross_revenue_usd) OVER () AS overall
  FROM stored_media
)
SELECT id, coalesce(given, d, y, overall) AS filled_gross,
  CASE WHEN given IS NOT NULL THEN 'given' WHEN d IS NOT NULL THEN 'director'
    WHEN y IS NOT NULL THEN 'year' WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS basis
FROM levels
"""

GROSS_CONCENTRATION = """
WITH running AS (
  SELECT id, gross_revenue_usd, row_number() OVER falling AS place,
    sum(gross_revenue_usd) OVER falling AS through, sum(gross_revenue_usd) OVER () AS total
  FROM stored_media WHERE gross_revenue_usd > 0
  WINDOW falling AS (ORDER BY gross_revenue_usd DESC, id)
)
SELECT id, gross_revenue_usd, place, CAST(through AS BIGINT) AS running_gross,
  through / total AS running_share,
  CASE WHEN (through - gross_revenue_usd) * 5 < total * 4 THEN 'head'
    WHEN (through - gross_revenue_usd) * 20 < total * 19 THEN 'middle' ELSE 'tail' END AS tier
FROM running
"""

GROSS_OUTLIERS = """
SELECT *, CASE WHEN gross_revenue_usd > q3 + 3 * (q3 - q1) THEN 'high'
  WHEN gross_revenue_usd < q1 - 3 * (q3 - q1) THEN 'low' END AS side
FROM (
  SELECT id, released_year, gross_revenue_usd,
    quantile_cont(gross_revenue_usd, 0.25) OVER (PARTITION BY released_year) AS q1,
    quantile_cont(gross_revenue_usd, 0.75) OVER (PARTITION BY released_year) AS q3
  FROM stored_media WHERE released_year IS NOT NULL
)
WHERE side IS NOT NULL
"""

MEASURE_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS titles,
      nullif(corr(x, y), 'NaN') AS pearson, nullif(corr(x_rank, y_rank), 'NaN') AS spearman
    FROM (
      SELECT {a} AS x, {b} AS y,
        rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
        rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
      FROM stored_media WHERE x IS NOT NULL AND y IS NOT NULL
    )""" for a, b in combinations(MEASURES, 2))

CERTIFICATE_RATING_BANDS = """
SELECT c.id AS certificate_id, certificate,
  count(m.id) FILTER (user_rating < 6) AS below_6,
  count(m.id) FILTER (user_rating BETWEEN 6 AND 6.9) AS from_6,
  count(m.id) FILTER (user_rating BETWEEN 7 AND 7.9) AS from_7,
  count(m.id) FILTER (user_rating BETWEEN 8 AND 8.9) AS from_8,
  count(m.id) FILTER (user_rating >= 9) AS from_9,
  count(m.id) FILTER (user_rating IS NULL) AS unrated, count(m.id) AS titles
FROM stored_certificates c FULL JOIN stored_media m ON m.certificate_id = c.id
GROUP BY 1, 2
"""

CATALOG_CUBE = f"""
WITH titles AS (SELECT *, {_DECADE} AS decade FROM stored_media),
placed AS (
  SELECT DISTINCT CAST(flags AS INT) AS rolled_up, if(flags & 4 = 0, genre_id, NULL) AS genre_id,
    if(flags & 2 = 0, decade, NULL) AS decade,
    if(flags & 1 = 0, certificate_id, NULL) AS certificate_id,
    id, gross_revenue_usd, no_of_votes, user_rating
  FROM (
    SELECT *, unnest(range(8)) AS flags FROM titles LEFT JOIN stored_media_genres ON media_id = id
  )
)
SELECT rolled_up, genre_id, decade, certificate_id, count(*) AS titles,
  CAST(sum(gross_revenue_usd) AS BIGINT) AS total_gross,
  CAST(sum(no_of_votes) AS BIGINT) AS total_votes, avg(user_rating) AS mean_rating
FROM placed GROUP BY 1, 2, 3, 4
"""

GENRE_YEAR_TREND = f"""
WITH {GENRE_TITLES},
yearly AS (
  SELECT genre_id, released_year, genre, count(*) AS titles,
    CAST(sum(gross_revenue_usd) AS BIGINT) AS total_gross
  FROM shelved WHERE released_year IS NOT NULL GROUP BY 1, 2, 3
)
SELECT y.genre_id, y.released_year, y.genre, y.titles,
  y.titles / (SELECT count(*) FROM stored_media m WHERE m.released_year = y.released_year)
    AS year_share,
  y.total_gross, y.total_gross - earlier.total_gross AS gross_change,
  (SELECT avg(user_rating) FROM shelved s WHERE s.genre_id = y.genre_id
    AND CAST(y.released_year AS BIGINT) - s.released_year BETWEEN 0 AND 4) AS rating_5y
FROM yearly y LEFT JOIN yearly earlier
  ON earlier.genre_id = y.genre_id AND earlier.released_year = CAST(y.released_year AS BIGINT) - 1
"""

TOP_TITLES_PER_GENRE = f"""
WITH {GENRE_TITLES}
SELECT genre_id, CAST(row_number() OVER best AS INT) AS place, genre, s.id AS media_id, title,
  director, user_rating, no_of_votes
FROM shelved s LEFT JOIN stored_directors d ON d.id = director_id
WHERE user_rating IS NOT NULL
WINDOW best AS (PARTITION BY genre_id ORDER BY user_rating DESC, no_of_votes DESC NULLS LAST, s.id)
QUALIFY place <= 10
"""

GENRE_PAIRS = f"""
WITH {GENRE_TITLES},
counted AS (SELECT *, count(*) OVER (PARTITION BY genre_id) AS own FROM shelved)
SELECT a.genre_id AS genre_id_a, b.genre_id AS genre_id_b, a.genre AS genre_a, b.genre AS genre_b,
  count(*) AS titles,
  count(*) * (SELECT count(DISTINCT id) FROM shelved) / (a.own * b.own) AS lift,
  avg(a.user_rating) AS mean_rating
FROM counted a JOIN counted b ON a.id = b.id AND a.genre_id < b.genre_id
GROUP BY 1, 2, 3, 4, a.own, b.own
"""

GENRE_KEYWORDS = rf"""
WITH {GENRE_TITLES},
used AS (
  SELECT DISTINCT id, lower(unnest(regexp_extract_all(overview, '\p{{L}}+'))) AS word
  FROM stored_media
),
scored AS (
  SELECT genre_id, genre, word, count(*) AS genre_titles, all_titles,
    count(*) / (all_titles + 10) AS score
  FROM shelved JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS all_titles FROM used) USING (id)
  GROUP BY genre_id, genre, word, all_titles
)
SELECT genre_id,
  CAST(row_number() OVER (PARTITION BY genre_id ORDER BY score DESC, word) AS INT) AS place,
  genre, word, genre_titles, all_titles, score
FROM scored QUALIFY place <= 20
"""

DIRECTOR_RANKING = f"""
SELECT director_id, director,
  row_number() OVER (
    ORDER BY mean_user_rating DESC NULLS LAST, mean_gross_revenue_usd DESC NULLS LAST, director_id
  ) AS place,
  titles, mean_user_rating, mean_gross_revenue_usd
FROM (
  SELECT director_id, director, count(*) AS titles,
    {mean_rating("user_rating")} AS mean_user_rating,
    {mean_int("gross_revenue_usd")} AS mean_gross_revenue_usd
  FROM stored_media JOIN stored_directors d ON d.id = director_id GROUP BY 1, 2
)
"""

DIRECTOR_CAREER_TREND = """
SELECT id, director_id, row_number() OVER career AS career_no,
  CAST(released_year AS BIGINT) - lag(released_year) OVER career AS years_since_last,
  avg(user_rating) OVER (
    PARTITION BY director_id ORDER BY CAST(released_year AS BIGINT)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS prior_mean_rating,
  avg(user_rating) OVER (career ROWS 2 PRECEDING) AS recent_mean_rating,
  CAST(sum(gross_revenue_usd) OVER career AS BIGINT) AS running_gross
FROM stored_media WHERE director_id IS NOT NULL AND released_year IS NOT NULL
WINDOW career AS (PARTITION BY director_id ORDER BY released_year, id)
"""

DIRECTOR_STAR_PARTNERSHIPS = f"""
WITH {STAR_CREDITS},
together AS (
  SELECT director_id, star_id, director, star, count(*) AS titles,
    CAST(sum(gross_revenue_usd) AS BIGINT) AS total_gross, avg(user_rating) AS rating_together,
    list(c.id) AS shared
  FROM credits c JOIN stored_directors d ON d.id = director_id
  GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
)
SELECT * EXCLUDE (shared),
  (SELECT avg(user_rating) FROM stored_media m
    WHERE m.director_id = t.director_id AND NOT list_contains(shared, m.id)) AS rating_apart
FROM together t
"""

STAR_METRICS = f"""
WITH {STAR_CREDITS}
SELECT star_id, star, count(*) AS titles, avg(user_rating) AS mean_user_rating,
  median(meta_score) AS median_meta_score,
  CAST(sum(gross_revenue_usd) AS BIGINT) AS total_gross_revenue_usd,
  min(released_year) AS first_year, max(released_year) AS last_year,
  first(id ORDER BY user_rating DESC NULLS LAST, id) AS best_media_id
FROM credits GROUP BY 1, 2
"""

STAR_CAREER_SPELLS = f"""
WITH {STAR_CREDITS},
steps AS (
  SELECT star_id, released_year, CAST(released_year AS BIGINT)
    - lag(released_year) OVER (PARTITION BY star_id ORDER BY released_year) AS step
  FROM credits WHERE released_year IS NOT NULL
),
spells AS (
  SELECT star_id, spell_no, min(released_year) AS first_year, max(released_year) AS last_year,
    count(*) AS titles
  FROM (
    SELECT *, CAST(1 + count(*) FILTER (step > 5)
      OVER (PARTITION BY star_id ORDER BY released_year) AS INT) AS spell_no
    FROM steps
  ) GROUP BY 1, 2
)
SELECT *, CAST(first_year AS BIGINT)
  - lag(last_year) OVER (PARTITION BY star_id ORDER BY spell_no) AS break_years
FROM spells
"""

ACTING_DIRECTORS = f"""
WITH {STAR_CREDITS},
people AS (
  SELECT coalesce(director, star) AS person, d.id AS director_id, s.id AS star_id,
    (SELECT count(*) FROM stored_media m WHERE m.director_id = d.id) AS directed,
    (SELECT count(*) FROM credits c WHERE c.star_id = s.id) AS starred,
    (SELECT count(*) FROM credits c WHERE c.star_id = s.id AND c.director_id = d.id)
      AS self_directed
  FROM stored_directors d FULL JOIN stored_stars s ON director = star
)
SELECT *, CASE WHEN directed > 0 AND starred > 0 THEN 'both' WHEN directed > 0 THEN 'director'
  WHEN starred > 0 THEN 'star' ELSE 'unused' END AS kind
FROM people
"""

WEEKLY_CHART_AS_OF = f"""
WITH {_RANKED_READINGS}
SELECT week_start, media_id, list_rank, user_rating, no_of_votes, fetched_at,
  read_in < week_start AS carried
FROM (SELECT DISTINCT read_in AS week_start FROM ranked) JOIN ranked ON read_in <= week_start
QUALIFY row_number() OVER (
  PARTITION BY week_start, media_id ORDER BY fetched_at DESC, reading_id DESC
) = 1
"""

WEEKLY_RANK_MOVERS = f"""
WITH {_RANKED_READINGS},
closings AS (
  SELECT media_id, read_in, last(list_rank ORDER BY fetched_at, reading_id) AS list_rank
  FROM ranked GROUP BY 1, 2
),
moves AS (
  SELECT c.read_in AS week_start, if(c.list_rank < p.list_rank, 'up', 'down') AS direction,
    c.media_id, title, p.list_rank AS previous_rank, c.list_rank AS closing_rank,
    abs(CAST(c.list_rank AS BIGINT) - p.list_rank) AS places_moved
  FROM closings c JOIN closings p ON p.media_id = c.media_id AND p.read_in = c.read_in - 7
  JOIN stored_media ON id = c.media_id
  WHERE c.list_rank <> p.list_rank
)
SELECT week_start, direction, CAST(row_number() OVER biggest AS INT) AS place,
  * EXCLUDE (week_start, direction)
FROM moves
WINDOW biggest AS (PARTITION BY week_start, direction ORDER BY places_moved DESC, media_id)
QUALIFY place <= 10
"""
