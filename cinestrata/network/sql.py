"""DuckDB SQL reference implementations of the non-iterative network queries, used in tests."""

from cinestrata.reports.sql import STAR_CREDITS

COSTAR_PAIRS = f"""
WITH {STAR_CREDITS},
counted AS (SELECT *, count(*) OVER (PARTITION BY star_id) AS own FROM credits)
SELECT a.star_id AS star_id_a, b.star_id AS star_id_b, count(*) AS titles,
  count(*) / (a.own + b.own - count(*)) AS overlap,
  min(a.released_year) AS first_year, max(a.released_year) AS last_year
FROM counted a JOIN counted b ON a.id = b.id AND a.star_id < b.star_id
GROUP BY a.star_id, b.star_id, a.own, b.own
"""

SIMILAR_TITLES_BY_CAST = f"""
WITH {STAR_CREDITS},
casts AS (SELECT id, star_id, count(*) OVER (PARTITION BY id) AS size FROM credits),
candidates AS (
  SELECT a.id AS media_id, b.id AS similar_id, CAST(count(*) AS INT) AS shared_stars,
    count(*) / (a.size + b.size - count(*)) AS similarity
  FROM casts a JOIN casts b ON a.star_id = b.star_id AND a.id <> b.id
  GROUP BY a.id, b.id, a.size, b.size HAVING count(*) >= 2
)
SELECT media_id,
  CAST(row_number() OVER (PARTITION BY media_id ORDER BY similarity DESC, similar_id) AS INT)
    AS place,
  similar_id, shared_stars, similarity
FROM candidates QUALIFY place <= 5
"""
