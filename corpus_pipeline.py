"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output documents, and the input directory.
All but the last preserve their input columns, updating ``n_chars`` where the text has changed.
The ``cinestrata.llm`` conventions for nulls, duplicate rows, extra columns and empty tables apply
throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cinestrata.llm import (
    jaccard_join,
    line_dedup,
    packing,
    quality_classifier,
    substring_dedup,
)
from cinestrata.llm.corpus import read_documents
from cinestrata.llm.queries import read_training_positives
from cinestrata.runtime import scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the positive labels in ``sf_dir``.

    If there are no positive labels, all documents are kept.
    """
    model = quality_classifier.fit(docs, read_training_positives(spark, sf_dir))
    classified_df = quality_classifier.classify(_nest_original_rows(docs), model)
    return classified_df.filter(col("predicted") == 1).select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last. Keeps all rows."""
    return _restore_rows_with_cleaned_text(
        line_dedup.remove_lines(_nest_original_rows(docs)), "n_dropped"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of duplicates, near-duplicates or empty texts."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 20-word span. Keeps all rows."""
    return _restore_rows_with_cleaned_text(
        substring_dedup.remove_repeats(_nest_original_rows(docs)), "n_removed"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 2,048-token sequences; an empty text contributes only its separator.

    Each chunk includes its ``tokens``, which ``packing.assemble_sequences`` combines into full
    sequences.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the documents in an input directory.

    Each stage is checkpointed to the shared scratch directory. Its intermediate tables and its
    input are then released, so at most two copies of the corpus are stored at a time.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch.scope() as scratch_scope:
            docs = scratch.replace_checkpoint(docs, stage(spark, docs, sf_dir))
            scratch_scope.spare(docs)
    return docs


def _nest_original_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct so an operator's output columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _restore_rows_with_cleaned_text(
    cleaned_df: DataFrame, removed_count_col: str
) -> DataFrame:
    """Unnest the original rows, updating ``text`` and, if present, ``n_chars``."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in cleaned_df.schema["row"].dataType.names:
        n_chars = when(col(removed_count_col) > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return cleaned_df.select(row.alias("row")).select("row.*")
