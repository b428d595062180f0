"""Check that every estimate is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right

import pytest

from cinestrata.estimates import queries, sketches
from cinestrata.plans.sql import NAME_OCCURRENCES, RAW_RECORDS
from cinestrata.reports.sql import GENRE_TITLES
from cinestrata.tables import RAW_FIELDS, STAR_FIELDS
from tests.comparing import rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact_value):
    return pytest.approx(exact_value, rel=0.05, abs=2 if exact_value else 0)


def test_profile(spark, data_dir):
    actual = rows(queries.approx_profile(spark, data_dir))
    assert [name for name, *_ in actual] == sorted(RAW_FIELDS)
    records = fetch_sql_rows("SELECT payload.* FROM raw_media", data_dir)
    for name, count, max_length, distinct_count, median in actual:
        field_index = RAW_FIELDS.index(name)
        values = [
            record[field_index] for record in records if record[field_index] is not None
        ]
        lengths = sorted(map(len, values))
        assert (count, max_length) == (len(values), max(lengths, default=None))
        assert distinct_count == approx_estimate(len(set(values)))
        assert median in (lengths or [None])
        assert (
            bisect_left(lengths, median)
            <= 0.51 * count
            >= count - bisect_right(lengths, median)
        )


def test_genre_reach(spark, data_dir):
    exact_sql = f"""
    WITH {GENRE_TITLES}
    SELECT genre_id, genre, count(DISTINCT id), count(DISTINCT star_id), count(DISTINCT director_id)
    FROM shelved LEFT JOIN stored_media_stars ON media_id = id GROUP BY 1, 2
    """
    assert rows(queries.approx_genre_reach(spark, data_dir)) == [
        (*exact_values, approx_estimate(star_count), approx_estimate(director_count))
        for *exact_values, star_count, director_count in fetch_sql_rows(
            exact_sql, data_dir
        )
    ]


def test_gross_quantiles(spark, data_dir):
    exact_sql = f"""
    WITH {GENRE_TITLES} SELECT genre_id, list(gross_revenue_usd ORDER BY gross_revenue_usd)
    FROM shelved WHERE gross_revenue_usd IS NOT NULL GROUP BY 1
    """
    gross_by_genre = dict(fetch_sql_rows(exact_sql, data_dir))
    actual = rows(queries.approx_gross_quantiles(spark, data_dir))
    assert len(actual) == 6 * len(gross_by_genre)
    for genre_id, pct, title_count, gross in actual:
        ranks = [
            rank
            for rank, value in enumerate(gross_by_genre[genre_id], 1)
            if value == gross
        ]
        assert title_count == len(gross_by_genre[genre_id])
        assert (
            min(abs(rank - title_count * pct / 100) for rank in ranks)
            <= 0.001 * title_count + 1
        )


def test_frequent_names(spark, data_dir):
    exact_sql = f"""
    WITH {RAW_RECORDS}, {NAME_OCCURRENCES}
    SELECT dimension, name, count(*) AS n, sum(n) OVER (PARTITION BY dimension) AS total
    FROM mentions WHERE dimension IN ('director', 'star') GROUP BY 1, 2 QUALIFY n * 1000 >= total
    """
    assert rows(queries.approx_frequent_names(spark, data_dir)) == fetch_sql_rows(
        exact_sql, data_dir
    )


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    director = "CASE WHEN id % 1000 = 0 THEN 'in' WHEN id % 1300 = 1 THEN 'out' ELSE string(id) END"
    records_df = spark.range(0, 1_000_000, 1, 4).selectExpr(
        "id AS record_pos",
        f"{director} AS director",
        *(f"string(NULL) AS {field}" for field in STAR_FIELDS),
    )
    actual = rows(sketches.find_frequent_names(records_df))
    assert actual == [("director", "in", pytest.approx(1000, abs=200), 1_000_000)]


def test_weekly_titles(spark, data_dir):
    readings_sql = """
    SELECT CAST(fetched_at AS DATE), media_id FROM rank_readings
    WHERE fetched_at IS NOT NULL AND media_id IS NOT NULL
    """
    readings = fetch_sql_rows(readings_sql, data_dir)

    def approx_title_count(last_day, window_days):
        return approx_estimate(
            len(
                {
                    media_id
                    for day, media_id in readings
                    if 0 <= (last_day - day).days < window_days
                }
            )
        )

    days = [day for day, _ in readings]
    assert rows(queries.approx_weekly_titles(spark, data_dir)) == [
        (
            day,
            days.count(day),
            approx_title_count(day, 1),
            approx_title_count(day, 7),
            approx_title_count(day, 10**6),
        )
        for day in sorted(set(days))
    ]
