"""Helpers for reading a corpus, building document keys and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from cinestrata.operators.skew import prepare_for_skew_join
from cinestrata.runtime.files import Location
from cinestrata.runtime.session import with_defaults

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_COLUMNS = "doc_id bigint, quality int, toxic int"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key columns that identify a document in intermediate tables; see ``document_key``.
DOCUMENT_KEY = ["id", "variant"]
_NULL_ID_SENTINEL = 2**63 - 1

# At this limit, the broadcast hash table is about 64 MB.
MAX_BROADCAST_IDS = 1_000_000

# Session defaults, applied only if the user has not set them. They never affect results.
CORPUS_DEFAULTS = {
    # Tasks allocate arrays about 20 times the size of their input text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Delete shuffle files after each pass instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

ColumnBuilder = Callable[[Column], Mapping[str, Column]]


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``input_dir``."""
    return _read_table(spark, input_dir, "documents", DOCUMENT_COLUMNS)


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``labels`` table from ``input_dir``. It covers a subset of the documents."""
    return _read_table(spark, input_dir, "labels", LABEL_COLUMNS)


def apply_session_defaults(df: DataFrame) -> DataFrame:
    """Apply the default settings to the DataFrame's session and return ``df`` unchanged."""
    conf = with_defaults(df.sparkSession).conf
    for key, value in CORPUS_DEFAULTS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return df


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text_col: Column) -> Column:
    return regexp_extract_all(text_col, lit(WORD_PATTERN), 0)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return transform(array(value), lambda x: func(x))[0]


def held_out(num_folds: int) -> Column:
    """Return whether the document is in the holdout fold, which must be excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def document_key() -> Column:
    """Build a non-null struct that identifies and orders documents despite null or repeated ids."""
    return struct(
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(text(), isnull("doc_id")).alias("variant"),
    )


def select_keyed_text(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, a non-null ``text`` and any extra columns."""
    columns = (
        {name: document_key()[name] for name in DOCUMENT_KEY}
        | {"text": text()}
        | extra_columns
    )
    return apply_session_defaults(docs).select(
        *(value.alias(name) for name, value in columns.items())
    )


def spare_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Add columns derived from ``value``, which is evaluated once per row."""
    temp_col = spare_name(df, "value")
    return (
        apply_session_defaults(df)
        .withColumn(temp_col, value)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def annotate(
    docs: DataFrame, results: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left-join ``results`` by document key and add columns derived from the match, or null."""
    key_col = spare_name(docs, "key")
    result_col = spare_name(docs, "found")
    keyed_results = results.select(
        struct(*DOCUMENT_KEY).alias(key_col), struct("*").alias(result_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(keyed_results, key_col, "left")
        .withColumns(dict(build_columns(col(result_col))))
        .drop(key_col, result_col)
    )


def flag_trusted(
    df: DataFrame, trusted: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Add a ``trusted`` flag for rows whose ``doc_id`` is in ``trusted``. Null ids never match.

    The lookup is broadcast if ``trusted`` has at most ``max_broadcast_ids`` rows. Only a larger
    lookup requires shuffling ``df``.
    """
    lookup = trusted.groupBy("doc_id").agg(lit(True).alias("trusted"))
    lookup = (
        broadcast(lookup)
        if trusted.count() <= max_broadcast_ids
        else prepare_for_skew_join(lookup)
    )
    return df.join(lookup, "doc_id", "left").fillna(False, ["trusted"])


def bucketize(splits: Column, max_splits: int, value: Column) -> Column:
    """Count the ``splits`` that are less than or equal to ``value``, using binary search.

    ``splits`` must be sorted and have at most ``max_splits`` elements.
    """
    steps = lit([1 << bit for bit in reversed(range(max(1, max_splits.bit_length())))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(splits, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def _read_table(
    spark: SparkSession, input_dir: str, table: str, schema: str
) -> DataFrame:
    path = (Location(spark, input_dir) / f"{table}.parquet").path
    return apply_session_defaults(spark.read.schema(schema).parquet(path))
