"""Edge-case tests for reports and quality checks, with hand-computed expected results."""

from datetime import date
from decimal import Decimal as D
from math import sqrt

import pytest

from cinestrata.quality import matching
from cinestrata.registry import get_all_queries
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import LoadRejected
from cinestrata.tables import RAW_FIELDS
from tests.building import at, reading, write_inputs
from tests.comparing import assert_rows, run_subtests

MINUTES_PER_WEEK = 7 * 24 * 60
GENRES = [(1, "Drama"), (2, "War")]
STARS = [(1, "Ann"), (2, "Bob"), (3, "Cy")]


def titles(columns, *values):
    """Build stored titles with the given columns and 1-based ids, parsing rating strings as decimals."""
    return [
        {"id": media_id}
        | {
            k: D(v) if k == "user_rating" and v else v
            for k, v in zip(columns.split(), row)
        }
        for media_id, row in enumerate(values, 1)
    ]


def records(fields, *values):
    """Build raw records with 1-based positions."""
    return [
        (position, dict(zip(fields.split(), row)))
        for position, row in enumerate(values, 1)
    ]


def make_case(expected, where="true", **tables):
    return tables, where, expected


REPORT_CASES = {
    # The mean rating of 7.05 rounds up to 7.1, and the top two titles tie.
    "weighted_rating_chart": make_case(
        stored_media=titles(
            "user_rating no_of_votes list_rank",
            *[("8.1", 25_000, 9), ("9.1", 0, 1), ("8.1", 25_000, None)],
            *[("6.1", 75_000, 1), ("5.9", 25_000, 3)],
        ),
        expected=[(1, 7.6, 1, 8), (3, 7.6, 2, None), (5, 6.5, 3, 0), (4, 6.35, 4, -3)],
    ),
    "critic_audience_gap": make_case(
        stored_media=titles(
            "meta_score user_rating released_year",
            *[(70, "7.0", 1990), (80, "8.0", 1999), (90, "6.0", 1995)],
            *[(50, "6.5", -1), (1, None, 0)],
        ),
        expected=[
            (1, 1990, 0, 10.0, 2 / 3),
            (2, 1990, 0, 10.0, 2 / 3),
            (3, 1990, 30, 10.0, 1.0),
            (4, -10, -15, -15.0, 1.0),
        ],
    ),
    "gross_imputation": make_case(
        stored_media=titles(
            "gross_revenue_usd director_id released_year",
            *[(0, 1, 2000), (5, 1, 2001), (100, None, 2001)],
            *[(None, 1, 2001), (None, None, 2001), (None, 2, None)],
        ),
        expected=[
            *[(1, 0.0, "given"), (2, 5.0, "given"), (3, 100.0, "given")],
            *[(4, 2.5, "director"), (5, 52.5, "year"), (6, 5.0, "overall")],
        ],
    ),
    # The cumulative shares before ranks 3 and 4 are exactly 0.8 and 0.95.
    "gross_concentration": make_case(
        stored_media=titles("gross_revenue_usd", [5], [40], [40], [15], [0], [None]),
        expected=[
            (2, 40, 1, 40, 0.4, "head"),
            (3, 40, 2, 80, 0.8, "head"),
            (4, 15, 3, 95, 0.95, "middle"),
            (1, 5, 4, 100, 1.0, "tail"),
        ],
    ),
    # Both years have IQR bounds of 70 and 140. A value equal to a bound is not an outlier.
    "gross_outliers": make_case(
        stored_media=titles(
            "released_year gross_revenue_usd",
            *((2000, gross) for gross in (69, 100, 105, 110, 140)),
            *((2001, gross) for gross in (70, 100, 105, 110, 141)),
        ),
        expected=[
            (1, 2000, 69, 100.0, 110.0, "low"),
            (10, 2001, 141, 100.0, 110.0, "high"),
        ],
    ),
    # The tied runtimes share an average rank of 1.5, and meta_score is constant.
    "measure_correlations": make_case(
        stored_media=titles(
            "released_year runtime_minutes meta_score",
            (1, 1, 5),
            (2, 1, 5),
            (6, 4, None),
        ),
        where="titles > 0",
        expected=[
            ("released_year", "runtime_minutes", 3, 9 / sqrt(14 * 6), sqrt(3) / 2),
            ("released_year", "meta_score", 2, None, None),
            ("runtime_minutes", "meta_score", 2, None, None),
        ],
    ),
    "certificate_rating_bands": make_case(
        stored_media=titles(
            "certificate_id user_rating",
            *[(1, "5.9"), (1, "6.0"), (1, "8.9"), (7, "9.0"), (None, None)],
        ),
        stored_certificates=[(1, "U"), (2, "A")],
        expected=[
            (1, "U", 1, 1, 0, 1, 0, 0, 3),
            (2, "A", 0, 0, 0, 0, 0, 0, 0),
            (None, None, 0, 0, 0, 0, 1, 1, 2),
        ],
    ),
    # A title with two genres is counted once in grouping sets that exclude genre.
    "catalog_cube": make_case(
        stored_media=titles("released_year gross_revenue_usd", (1999, 10)),
        stored_media_genres=[(1, 1), (1, 2), (9, 1)],
        expected=[
            (
                grouping_id,
                genre,
                None if grouping_id & 2 else 1990,
                None,
                1,
                10,
                None,
                None,
            )
            for grouping_id in range(8)
            for genre in ([None] if grouping_id & 4 else [1, 2])
        ],
    ),
    # 2000 is in the rolling window for 2004 but not for 2005. Only 2005 has prior-year data.
    "genre_year_trend": make_case(
        stored_media=titles(
            "released_year user_rating gross_revenue_usd",
            *[
                (2000, "4.0", 1),
                (2004, "6.0", 10),
                (2005, "9.0", 7),
                (2005, None, None),
            ],
        ),
        stored_genres=GENRES,
        stored_media_genres=[(1, 1), (2, 1), (3, 1)],
        expected=[
            (1, 2000, "Drama", 1, 1.0, 1, None, 4.0),
            (1, 2004, "Drama", 1, 1.0, 10, None, 5.0),
            (1, 2005, "Drama", 1, 0.5, 7, -3, 7.5),
        ],
    ),
    "top_titles_per_genre": make_case(
        stored_media=titles(
            "user_rating no_of_votes", ("8", None), *[("8", 0)] * 10, (None, 9)
        ),
        stored_genres=GENRES,
        stored_media_genres=[(media_id, 2) for media_id in range(1, 13)],
        expected=[
            (2, rank, "War", rank + 1, None, None, D(8), 0) for rank in range(1, 11)
        ],
    ),
    "genre_pairs": make_case(
        stored_media=titles("user_rating", ["7.0"], [None], ["1.0"], ["1.0"], ["1.0"]),
        stored_genres=GENRES,
        stored_media_genres=[(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 2), (5, 9)],
        expected=[(1, 2, "Drama", "War", 2, 2 * 4 / (3 * 3), 7.0)],
    ),
    "genre_keywords": make_case(
        stored_media=titles("overview", ["Zoo, zoo & Élan's"], ["s"]),
        stored_genres=GENRES,
        stored_media_genres=[(1, 1)],
        expected=[
            (1, 1, "Drama", "zoo", 1, 1, 1 / 11),
            (1, 2, "Drama", "élan", 1, 1, 1 / 11),
            (1, 3, "Drama", "s", 1, 2, 1 / 12),
        ],
    ),
    # 7.05 rounds to 7.1, and both 2.5 and 1.5 round to 2, so the id breaks the tie.
    "director_ranking": make_case(
        stored_media=titles(
            "director_id user_rating gross_revenue_usd",
            *[(1, "7.1", None), (2, "7.0", 1), (2, "7.1", 2)],
            *[(3, "7.1", 2), (3, None, 3), (9, "9", 9)],
        ),
        stored_directors=STARS,
        expected=[
            (2, "Bob", 1, 2, D("7.1"), 2),
            (3, "Cy", 2, 2, D("7.1"), 2),
            (1, "Ann", 3, 1, D("7.1"), None),
        ],
    ),
    # A title's prior average rating excludes other titles from the same year.
    "director_career_trend": make_case(
        stored_media=titles(
            "director_id released_year user_rating gross_revenue_usd",
            *[(1, 2003, "6.0", 5), (1, 2000, "2.0", None), (1, 2003, None, 1)],
            *[(1, 2004, "8.0", None), (1, None, "9.0", 9)],
        ),
        expected=[
            (2, 1, 1, None, None, 2.0, None),
            (1, 1, 2, 3, 2.0, 4.0, 5),
            (3, 1, 3, 0, 2.0, 4.0, 6),
            (4, 1, 4, 1, 4.0, 7.0, 6),
        ],
    ),
    "director_star_partnerships": make_case(
        stored_media=titles(
            "director_id user_rating gross_revenue_usd",
            *[(1, "8.0", 4), (1, None, None), (1, "5.0", 9)],
        ),
        stored_directors=[(1, "Dee")],
        stored_stars=STARS,
        stored_media_stars=[(1, 1), (2, 1), (1, 2)],
        expected=[(1, 1, "Dee", "Ann", 2, 4, 8.0, 5.0)],
    ),
    "star_metrics": make_case(
        stored_media=titles(
            "user_rating meta_score released_year",
            *[(None, 70, 1990), ("7.0", 71, None), ("7.0", None, 2001)],
        ),
        stored_stars=STARS,
        stored_media_stars=[(1, 1), (2, 1), (3, 1), (9, 2)],
        expected=[(1, "Ann", 3, 7.0, 70.5, None, 1990, 2001, 2)],
    ),
    # A gap of exactly five years continues a career spell; a six-year gap starts a new one.
    "star_career_spells": make_case(
        stored_media=titles("released_year", [1990], [1995], [1995], [2001], [None]),
        stored_stars=STARS,
        stored_media_stars=[(media_id, 1) for media_id in range(1, 6)],
        expected=[(1, 1, 1990, 1995, 3, None), (1, 2, 2001, 2001, 1, 6)],
    ),
    "acting_directors": make_case(
        stored_media=titles("director_id", [7], [7], [8]),
        stored_directors=[(7, "Ann"), (8, "ann")],
        stored_stars=STARS,
        stored_media_stars=[(1, 1), (3, 1), (3, 2), (9, 3)],
        expected=[
            ("Ann", 7, 1, 2, 2, 1, "both"),
            ("ann", 8, None, 1, 0, 0, "director"),
            ("Bob", None, 2, 0, 1, 0, "star"),
            ("Cy", None, 3, 0, 0, 0, "unused"),
        ],
    ),
    # Weeks start on Monday at 00:00, and weeks without readings are omitted.
    "weekly_chart_as_of": make_case(
        rank_readings=[
            reading(1, MINUTES_PER_WEEK - 1, rank=5),
            reading(2, MINUTES_PER_WEEK - 1, rank=4, rating=None),
            reading(3, 2 * MINUTES_PER_WEEK, media_id=2),
        ],
        expected=[
            (date(2025, 1, 6), 1, 4, None, 1000, at(MINUTES_PER_WEEK - 1), False),
            (date(2025, 1, 20), 1, 4, None, 1000, at(MINUTES_PER_WEEK - 1), True),
            (date(2025, 1, 20), 2, 100, D(7), 1000, at(2 * MINUTES_PER_WEEK), False),
        ],
    ),
    "weekly_rank_movers": make_case(
        stored_media=titles("title", ["Echo"], ["Skips a week"]),
        rank_readings=[
            *(
                reading(week, week * MINUTES_PER_WEEK, rank=rank)
                for week, rank in enumerate([9, 2, 2, 3])
            ),
            *(
                reading(9 + week, week * MINUTES_PER_WEEK, media_id=2, rank=week)
                for week in (0, 2)
            ),
        ],
        expected=[
            (date(2025, 1, 13), "up", 1, 1, "Echo", 9, 2, 7),
            (date(2025, 1, 27), "down", 1, 1, "Echo", 2, 3, 1),
        ],
    ),
    "costar_pairs": make_case(
        stored_media=titles("released_year", [1990], [None], [2000]),
        stored_stars=STARS,
        stored_media_stars=[
            (1, 1),
            (1, 2),
            (1, 9),
            (2, 1),
            (2, 2),
            (3, 2),
            (9, 1),
            (9, 3),
        ],
        expected=[(1, 2, 2, 2 / 3, 1990, 1990)],
    ),
    # Timestamp ties resolve to the highest reading id, and reverting to 7.0 creates a new version.
    "rating_history": make_case(
        rank_readings=[
            reading(reading_id, minute, rating=rating)
            for reading_id, (minute, rating) in enumerate(
                [(0, "7.0"), (1, "9.9"), (1, "7.0"), (2, "7.5"), (3, None), (4, "7.0")]
            )
        ],
        expected=[
            (1, 1, D("7.0"), at(0), at(2), False, 2),
            (1, 2, D("7.5"), at(2), at(4), False, 1),
            (1, 3, D("7.0"), at(4), None, True, 1),
        ],
    ),
}

QUALITY_CHECK_CASES = {
    "catalog_diff": make_case(
        stored_media=titles(
            "title released_year meta_score list_rank",
            *[
                ("A", 2000, 50, 9),
                ("A", 2000, 1, 1),
                ("B", 2000, None, None),
                ("C", 2000, 1, 1),
            ],
        ),
        raw_media=records(
            "series_title released_year meta_score list_rank",
            *[
                ("A", "2000", "2", "1"),
                ("A", "2000.0", "50", "4"),
                ("B", "2000", "3", "1"),
            ],
            *[("C", "2001", "1", "1"), ("D", "PG", "1", "1")],
        ),
        expected=[
            ("A", 2000, "same", 1, 2, None, 5),
            ("B", 2000, "changed", 3, 3, "meta_score", None),
            ("C", 2000, "dropped", 4, None, None, None),
            ("C", 2001, "added", None, 4, None, None),
        ],
    ),
    "rank_gaps": make_case(
        raw_media=records("list_rank", ["3"], ["4"], ["4"], ["6"], ["#5"], ["-1"]),
        expected=[(1, 2, 2), (5, 5, 1)],
    ),
    "edition_drift": make_case(
        stored_media=titles("meta_score", [10], [20], [30], [40]),
        raw_media=records("meta_score", ["30"], ["40"], ["n/a"], [None]),
        where="measure = 'meta_score'",
        expected=[("meta_score", 4, 0.0, 2, 0.5, 0.5)],
    ),
    "repeated_titles": make_case(
        raw_media=records(
            "series_title", ["A"], [None], ["a"], [""], ["A"], [None], ["A"]
        ),
        expected=[(5, "A", 2, 1), (7, "A", 3, 1), (6, None, 2, 2)],
    ),
    "value_counts": make_case(
        raw_media=records("genre", ["A, B"], ["A, B"], [""], [""], ["B, A"], [None]),
        expected=[
            ("genre", "A, B", 2, 1),
            ("genre", "", 2, 1),
            ("genre", "B, A", 1, 3),
        ],
    ),
    "missing_patterns": make_case(
        raw_media=[
            (1, None),
            (2, {}),
            (3, dict.fromkeys(RAW_FIELDS, "")),
            (4, dict.fromkeys(RAW_FIELDS[1:], "x")),
        ],
        expected=[
            (",".join(RAW_FIELDS), 17, 2, 0.5, 1),
            ("", 0, 1, 0.25, 3),
            ("list_rank", 1, 1, 0.25, 4),
        ],
    ),
    "star_billing": make_case(
        raw_media=records("star1 star3 star4", ("Ann", "", "Ann"), ()),
        expected=[(1, 1, "Ann", False), (1, 3, "", False), (1, 4, "Ann", True)],
    ),
    "check_primary_key": make_case(
        raw_media=records(
            "series_title released_year", ("", "1"), ("", "1.0"), ("", "1"), ("A", None)
        ),
        expected=[(1, "", "1", "repeated", 2), (4, "A", None, "null_in_key", 1)],
    ),
    "check_unique": make_case(
        raw_media=records("list_rank", ["7"], ["007"], ["7"], [None], [None]),
        stored_media=titles("poster_link", [""], [""]),
        expected=[
            ("raw_media.list_rank", "7", 2, 1, 3),
            ("stored_media.poster_link", "", 2, 1, 2),
        ],
    ),
    "check_foreign_keys": make_case(
        stored_media=titles("director_id", [5], [5], [None]),
        stored_media_stars=[(8, 9)],
        expected=[
            ("stored_media.director_id", 5, 2),
            ("stored_media_stars.media_id", 8, 1),
            ("stored_media_stars.star_id", 9, 1),
        ],
    ),
    # The first record is just within the range of each data type; the second overflows it.
    "check_type_range": make_case(
        raw_media=records(
            "user_rating list_rank runtime gross released_year meta_score no_of_votes",
            ["9.9499999999999999", *["2147483647"] * 6],
            ["9.95", *["2147483648"] * 6],
        ),
        expected=[
            (2, "user_rating", "decimal(2,1)", "9.95"),
            *(
                (2, column, "int", "2147483648")
                for column in ("list_rank", "runtime_minutes", "gross_revenue_usd")
                + ("released_year", "meta_score", "no_of_votes")
            ),
        ],
    ),
    "load_reconciliation": make_case(
        ingestion_log=[
            (load_id, "api", at(0), n) for load_id, n in enumerate([1, 1, 0, None], 1)
        ],
        rank_readings=[
            reading(load_id, 0, load_id=load_id) for load_id in (1, 1, 3, 5)
        ],
        expected=[
            (1, 1, 2, 1, 0, "ok"),
            (2, 1, 0, 0, -1, "short"),
            (3, 0, 1, 1, 1, "over"),
            (4, None, 0, 0, None, "no_count"),
            (5, None, 1, 1, None, "unlogged"),
        ],
    ),
    "lookup_or_null": make_case(
        raw_media=records(
            "series_title director", ("Twin", "Ann"), ("", "ann"), (None, None)
        ),
        stored_media=titles("title", ["Twin"], ["Twin"], [""], [None]),
        stored_directors=STARS,
        expected=[(1, None, 1, None), (2, None, None, 3), (3, None, None, None)],
    ),
    "name_variants": make_case(
        raw_media=records(
            "director star1 star2", ("Zoé  Li ", "Zoé Li", "Zoe Li"), ("", " ")
        ),
        expected=[(name, "zoé li", 1, "Zoé Li") for name in ("Zoé  Li ", "Zoé Li")],
    ),
}


@pytest.mark.parametrize(
    "cases", [REPORT_CASES, QUALITY_CHECK_CASES], ids=["reports", "checks"]
)
def test_queries_return_expected_rows(spark, subtests, tmp_path, cases):
    def check_query(name):
        tables, where, expected = cases[name]
        result_df = get_all_queries()[name](
            spark, write_inputs(tmp_path / name, **tables)
        )
        assert_rows(result_df.filter(where), expected)

    run_subtests(subtests, cases, check_query)


def test_unknown_name_rejects_entire_record(spark, warehouse, tmp_path):
    raw_records = records("genre star1", ("War", "Ann"), ("War, war", "Ann"))
    input_dir = write_inputs(
        tmp_path, raw_media=raw_records, stored_genres=GENRES, stored_stars=STARS
    )
    inputs = Inputs(spark, input_dir)
    resolved_df = matching.resolve_or_quarantine(
        warehouse, inputs.records, inputs.catalog
    )
    assert_rows(resolved_df, [(1, "genre", 2, "War"), (1, "star", 1, "Ann")])
    assert_rows(warehouse.quarantined(matching.UNKNOWN_NAMES), [(2, "genre", "war")])
    with pytest.raises(LoadRejected, match=matching.UNKNOWN_NAMES):
        matching.resolve_or_quarantine(
            warehouse, inputs.records, inputs.catalog, strict=True
        )
    valid_df = inputs.records.filter("record_pos = 1")
    assert (
        matching.resolve_or_quarantine(
            warehouse, valid_df, inputs.catalog, strict=True
        ).count()
        == 2
    )


def test_unmatched_rows_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    child_df = spark.range(4).selectExpr("nullif(id, 3) AS media_id")
    parent_df = spark.range(2)
    assert_rows(
        matching.require_match(warehouse, child_df, "media_id", parent_df), [(0,), (1,)]
    )
    assert_rows(warehouse.quarantined(matching.UNMATCHED_ROWS), [(2,), (None,)])
    with pytest.raises(LoadRejected, match=matching.UNMATCHED_ROWS):
        matching.require_match(warehouse, child_df, "media_id", parent_df, strict=True)
