import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit, struct, when

from cinestrata.functions import dates, numbers, rounding, text
from cinestrata.plans import records
from cinestrata.runtime.actions import create_small_dataframe
from tests.comparing import assert_rows, rows

NUMERALS = [
    "".join(parts)
    for parts in product(
        ["", "-", " +"],
        ["", "0", "1", "007", "11", "995", "2147483647", "2147483648", "9" * 45],
        [
            "",
            ".",
            ".0",
            ".5",
            ".65",
            ".64" + "9" * 20,
            "." + "0" * 45 + "1",
            "." + "9" * 45,
        ],
        ["", "e0", "E+1", "e-2 ", "e46", "e-400", "e400"],
    )
]
INVALID_NUMERALS = [
    "n/a",
    "NaN",
    "Infinity",
    "1d",
    "0x1F",
    "7,4",
    "1 2",
    "5\n",
    "\t5",
    "٣",
    "--1",
    "1e",
    "1_0",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def texts(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    # The shuffle prevents constant folding, so Spark runs its generated code.
    yield create_small_dataframe(
        spark, zip([*NUMERALS, *INVALID_NUMERALS]), "text string"
    ).repartition(2)
    spark.conf.unset("spark.sql.ansi.enabled")


def outcome(parsed):
    return parsed.value, parsed.problem


def parse_decimal(numeral):
    match = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", numeral, re.ASCII
    )
    return Decimal(numeral) if match else None


def as_int(value):
    if value is None:
        return None, "junk"
    if Fraction(value).denominator > 1:
        return None, "fraction"
    return (int(value), None) if -(2**31) <= value < 2**31 else (None, "range")


def as_rating(value):
    if value is None:
        return None, "junk"
    if value.copy_abs() >= Decimal("9.95"):
        return None, "range"
    return value.quantize(Decimal("0.1"), ROUND_HALF_UP), None


def test_numeric_strings_are_parsed_exactly(texts):
    column = col("text")
    parsed_df = texts.select(
        column,
        *outcome(numbers.parse_integer(column)),
        *outcome(numbers.parse_whole_numeral(column)),
        *outcome(numbers.parse_rating(column)),
    )
    assert_rows(
        parsed_df,
        (
            (
                numeral,
                *as_int(None if set(numeral) & set(".eE") else parse_decimal(numeral)),
                *as_int(parse_decimal(numeral)),
                *as_rating(parse_decimal(numeral)),
            )
            for numeral in [*NUMERALS, *INVALID_NUMERALS]
        ),
    )


def test_numeric_strings_are_compared_exactly(texts):
    bounds = [1, 11, 0, -1, 7.65]

    def compare(value, bound):
        return None if value is None else int(value.compare(Decimal(str(bound))))

    assert_rows(
        texts.select(
            "text",
            *(numbers.compare_numeric_string(col("text"), bound) for bound in bounds),
        ),
        (
            (n, *(compare(parse_decimal(n), bound) for bound in bounds))
            for n in [*NUMERALS, *INVALID_NUMERALS]
        ),
    )


@pytest.mark.parametrize(
    ("parse", "given", "expected"),
    [
        (numbers.parse_leading_integer, "142 min", (142, None)),
        (numbers.parse_leading_integer, "90", (90, None)),
        (numbers.parse_leading_integer, "90min", (None, "junk")),
        (numbers.parse_leading_integer, " 90 min", (None, "junk")),
        (numbers.parse_grouped_integer, "28,341,469", (28_341_469, None)),
        (numbers.parse_grouped_integer, "2,147,483,648", (None, "range")),
        (numbers.parse_grouped_integer, "$5", (None, "junk")),
        (numbers.parse_grouped_integer, None, (None, None)),
        (numbers.parse_whole_numeral, None, (None, None)),
        (numbers.parse_whole_numeral, "0e99999999999999", (0, None)),
        (numbers.parse_rating, "1e-99999999999999", (0, None)),
        (numbers.parse_rating, None, (None, None)),
    ],
)
def test_parsers_handle_units_commas_nulls_and_extreme_exponents(
    spark, parse, given, expected
):
    assert_rows(
        spark.range(1).select(*outcome(parse(lit(given).cast("string")))), [expected]
    )


def test_record_parsing_fast_path_matches_full_validation(texts):
    edge_cases = [
        "999999999",
        "1,000,000,000",
        "999,999,999",
        "5 min",
        "5 min ",
        "9.9",
        "1;1",
        None,
    ]
    texts = texts.union(
        create_small_dataframe(texts.sparkSession, zip(edge_cases), "text string")
    )
    fields = [spec.field for spec in records.NUMERIC_FIELDS]
    raw_df = texts.withColumn("varied", explode(lit(fields))).select(
        struct("varied", "text").cast("string").alias("record_pos"),
        *(when(col("varied") == field, col("text")).alias(field) for field in fields),
    )
    parsed = {spec: spec.parsed() for spec in records.NUMERIC_FIELDS}
    valid_df = raw_df
    for spec, number in parsed.items():
        is_tolerated = (number.problem == "junk") & spec.form.lenient
        valid_df = valid_df.filter(number.problem.isNull() | is_tolerated)
    assert_rows(
        records.parse_valid_records(raw_df).select(
            "record_pos", *(spec.column for spec in parsed)
        ),
        rows(
            valid_df.select("record_pos", *(number.value for number in parsed.values()))
        ),
    )


def test_integer_division_rounds_half_even_and_half_away_from_zero(spark):
    cases = list(product([*range(-7, 8), 2**61 + 1], [1, 2, 4]))
    total, count = col("total"), col("n")

    def round_half_away(value):
        return int(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)

    assert_rows(
        create_small_dataframe(
            spark, [*cases, (5, 0)], "total bigint, n bigint"
        ).select(
            "*",
            rounding.divide_half_even(total, count),
            rounding.divide_half_away(total, count),
        ),
        [
            (t, n, round(Fraction(t, n)), round_half_away(Fraction(t, n)))
            for t, n in cases
        ]
        + [(5, 0, None, None)],
    )


def test_mean_rating_avoids_double_rounding_for_large_groups(spark):
    rating = when(col("id") < 199_990, 7.7).otherwise(7.6).cast("decimal(2,1)")
    assert_rows(
        spark.range(400_000).agg(rounding.mean_rating(rating)), [(Decimal("7.6"),)]
    )


def test_dates_and_week_starts_use_utc(spark):
    timestamps = [
        datetime(2025, 1, 6, tzinfo=UTC),
        datetime(2025, 1, 5, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    assert_rows(
        create_small_dataframe(spark, zip(timestamps), "t timestamp").select(
            dates.to_utc_date("t"), dates.utc_week_start("t")
        ),
        [
            (date(2025, 1, 6), date(2025, 1, 6)),
            (date(2025, 1, 5), date(2024, 12, 30)),
            (date(1969, 12, 31), date(1969, 12, 29)),
        ],
    )


def test_text_is_split_tokenized_and_normalized(spark):
    result_df = spark.range(1).select(
        text.split_list(lit("A,B, C, "), ", "),
        text.split_list(lit("a|b.c"), "|"),
        text.words(lit("Été's 2nd\nЮна")),
        text.normalize_name(lit("  ZOË   Ode\t")),
    )
    assert_rows(
        result_df,
        [(["A,B", "C", ""], ["a", "b.c"], ["été", "s", "nd", "юна"], "zoë ode\t")],
    )
