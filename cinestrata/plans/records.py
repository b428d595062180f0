"""What a raw record means: its typed values, its problems and the names that it mentions.

A record is refused when a strict number is junk, or when any number is a fraction or out of range.
Junk in a lenient number only makes that value null.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cinestrata import tables
from cinestrata.functions import numbers
from cinestrata.functions.text import split_list
from cinestrata.operators.ordering import add_row_numbers
from cinestrata.operators.selection import filter_not_null

# The raw fields that hold each dimension's names.
NAME_FIELDS = {
    "director": ("director",),
    "certificate": ("certificate",),
    "genre": ("genre",),
    "star": tables.STAR_FIELDS,
}


@dataclass(frozen=True)
class NumberFormat:
    """How one kind of number is read. Text that matches ``usual`` certainly has no problem."""

    parse: Callable[[Column], numbers.ParsedNumber]
    usual: str
    lenient: bool

    def refuses(self, text: Column) -> Column:
        problem = self.parse(text).problem
        return problem.isNotNull() & (
            problem != numbers.MALFORMED if self.lenient else True
        )

    def accepted_value(self, text: Column) -> Column:
        """The value of text that does not refuse its record."""
        parsed = self.parse(text)
        return when(parsed.well_formed, parsed.cast) if self.lenient else parsed.cast


@dataclass(frozen=True)
class NumericField:
    """A raw text field and the column of the fact table that it becomes."""

    field: str
    column: str
    form: NumberFormat

    def parsed(self) -> numbers.ParsedNumber:
        return self.form.parse(col(self.field))


_RANK = NumberFormat(numbers.parse_integer, r"\d{1,9}", lenient=False)
_DURATION = NumberFormat(
    numbers.parse_leading_integer, r"\d{1,9}(?: min)?", lenient=False
)
_MONEY = NumberFormat(
    numbers.parse_grouped_integer, r"\d{1,3}(?:,\d{3}){0,2}", lenient=False
)
_COUNT = NumberFormat(numbers.parse_whole_numeral, r"\d{1,9}", lenient=True)
_RATING = NumberFormat(numbers.parse_rating, r"\d(?:\.\d)?", lenient=True)

NUMERIC_FIELDS = (
    NumericField("list_rank", "list_rank", _RANK),
    NumericField("runtime", "runtime_minutes", _DURATION),
    NumericField("gross", "gross_revenue_usd", _MONEY),
    NumericField("released_year", "released_year", _COUNT),
    NumericField("meta_score", "meta_score", _COUNT),
    NumericField("no_of_votes", "no_of_votes", _COUNT),
    NumericField("user_rating", "user_rating", _RATING),
)


def is_rejected() -> Column:
    """Whether a raw record cannot be loaded; never null."""
    # Inside ``exists`` the exact checks are interpreted. As generated code they would make a method
    # too large for the JVM to compile, and slow down every record.
    checks = (
        exists(array(*(spec.field for spec in specs)), form.refuses)
        for form, specs in groupby(NUMERIC_FIELDS, lambda spec: spec.form)
    )
    return when(_matches_standard_formats(), False).otherwise(
        reduce(operator.or_, checks)
    )


def parse_valid_records(records: DataFrame) -> DataFrame:
    """The records that can be loaded, with the fact table's column names and types."""
    typed = {
        spec.column: spec.form.accepted_value(col(spec.field))
        for spec in NUMERIC_FIELDS
    }
    return (
        records.filter(~is_rejected())
        .withColumns(typed)
        .drop(*(spec.field for spec in NUMERIC_FIELDS if spec.field != spec.column))
        .withColumnRenamed("series_title", "title")
    )


def find_field_errors(records: DataFrame) -> DataFrame:
    """One row per number that does not load as it is, with outcome 'refused' or 'nulled'."""
    findings = (
        struct(
            lit(spec.field).alias("field_name"),
            col(spec.field).alias("raw_value"),
            spec.parsed().problem.alias("problem"),
            lit(spec.form.lenient).alias("lenient"),
        )
        for spec in NUMERIC_FIELDS
    )
    nulled = col("lenient") & (col("problem") == numbers.MALFORMED)
    return (
        records.filter(~_matches_standard_formats())
        .select("record_pos", inline(array(*findings)))
        .filter(col("problem").isNotNull())
        .withColumn("outcome", when(nulled, "nulled").otherwise("refused"))
        .drop("lenient")
    )


def get_rejection_reasons(records: DataFrame) -> DataFrame:
    """The field, text and problem behind each refused record."""
    return (
        find_field_errors(records).filter(col("outcome") == "refused").drop("outcome")
    )


def with_fact_ids(records: DataFrame) -> DataFrame:
    """Add the fact ``id``: 1..n in source order, counting refused records too."""
    return add_row_numbers(records, ["record_pos"], "id")


def genre_names() -> Column:
    """The distinct genres that a record lists."""
    return array_distinct(split_list("genre", tables.GENRE_SEPARATOR))


def star_names() -> Column:
    """The distinct stars that a record bills."""
    return array_distinct(array_compact(array(*tables.STAR_FIELDS)))


def explode_linked_names(
    records: DataFrame, ids: Sequence[str], kind: str
) -> DataFrame:
    """One row per record and distinct genre or star, in a column named after the kind."""
    names = {"genre": genre_names, "star": star_names}[kind]()
    return records.select(*ids, explode(names).alias(kind))


def mentions(records: DataFrame, kinds: Iterable[str] = tables.DIMENSIONS) -> DataFrame:
    """``record_pos``, ``dimension`` and ``name`` of every non-null name, from a single scan."""

    def names(kind: str) -> Column:
        if kind == "genre":
            return split_list("genre", tables.GENRE_SEPARATOR)
        return array(*NAME_FIELDS[kind])

    lists = (
        struct(lit(kind).alias("dimension"), names(kind).alias("name"))
        for kind in kinds
    )
    by_kind = records.select("record_pos", inline(array(*lists)))
    return filter_not_null(by_kind.withColumn("name", explode("name")), "name")


def rating_between(rating: Column, above: float, under: float) -> Column:
    """Whether a raw rating is a number strictly between the bounds."""
    high_enough = numbers.compare_numeric_string(rating, above) > 0
    return high_enough & (numbers.compare_numeric_string(rating, under) < 0)


def _matches_standard_formats() -> Column:
    """Whether all of a record's numbers are missing or in their usual form.

    Nearly all records are, and this single match spares them the exact checks of seven fields.
    """
    texts = (coalesce(spec.field, lit("0")) for spec in NUMERIC_FIELDS)
    pattern = ";".join(spec.form.usual for spec in NUMERIC_FIELDS)
    return concat_ws(";", *texts).rlike(rf"\A{pattern}\z")
