"""Queries that run each corpus operator with production settings on an input folder's documents.

Each query reports a few columns for every document. Text and token id outputs are returned as
digests, which are sufficient to audit a run or compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    left,
    length,
    lit,
    octet_length,
    right,
    sha2,
    shiftright,
    size,
    substring_index,
)

from cinestrata.llm import (
    bpe,
    fingerprints,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
)
from cinestrata.llm.corpus import held_out, read_documents, read_labels, text, words

SHARDS = 8
LANGUAGE_MODEL_FOLDS = 10
CLASSIFIER_FOLDS = 5


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word spans; return word counts and a digest of each remaining text."""
    cleaned = substring_dedup.remove_repeats(read_documents(spark, folder))
    return cleaned.withColumn("kept", words(text())).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(array_join("kept", " ")).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return text counts and quality rule results, using documents labelled good as the target."""
    docs = read_documents(spark, folder)
    weights = quality_rules.fit_weights(
        docs, read_labels(spark, folder).filter("quality = 1")
    )
    return quality_rules.apply_quality_rules(
        docs.select("doc_id", "text"), weights
    ).drop("text")


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight equal-sized shards, clustered by language, source and size."""
    metadata = read_documents(spark, folder).select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text()).cast("long") + 1).alias("size"),
        crc32(text()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        metadata, ["lang", "source", "size"], SHARDS, tie_break=["doc_id", "text_crc32"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, folder)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each document's fingerprint before and after an edit.

    The edit replaces the second half of the text with the start of the next document.
    """
    current_text = col("text")
    next_text = col("next_text")
    n_chars = col("n_chars")
    half_length = shiftright(n_chars, 1).cast("int")
    segment_cols = {
        "head": left(current_text, n_chars.cast("int") - half_length),
        "tail": right(current_text, half_length),
        "patch": left(next_text, half_length),
    }
    # Replace the whole paragraph in which the edit starts; earlier paragraphs are not reprocessed.
    paragraph_prefix = substring_index("head", "\n", -1)
    before = fingerprints.fingerprint(current_text)
    fingerprint_cols = {
        "before": before,
        "after": fingerprints.update(
            before, concat(paragraph_prefix, "tail"), concat(paragraph_prefix, "patch")
        ),
        "next": fingerprints.fingerprint(next_text),
    }
    return (
        fingerprints.with_next_text(read_documents(spark, folder))
        .withColumn("n_chars", length(current_text).cast("long"))
        .withColumns(segment_cols)
        .withColumns(fingerprint_cols)
        .select(
            "doc_id",
            "n_chars",
            _sha256(concat("head", "patch")).alias("edited_sha256"),
            fingerprints.as_hex(col("before")).alias("fingerprint"),
            fingerprints.as_hex(col("after")).alias("edited_fingerprint"),
            fingerprints.tanimoto_similarity(col("before"), col("after")).alias(
                "near_edited"
            ),
            fingerprints.tanimoto_similarity(col("before"), col("next")).alias(
                "near_next"
            ),
        )
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (5-gram Jaccard >= 0.8)."""
    clusters = jaccard_join.similarity_classes(read_documents(spark, folder))
    return clusters.select("doc_id", "class_id", "n_links")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop long lines found in five or more documents; return line counts and text digests."""
    cleaned = line_dedup.remove_lines(read_documents(spark, folder))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text()).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", held_out(LANGUAGE_MODEL_FOLDS).alias("held_out")
    )
    return language_model.score_documents(docs, training=~col("held_out")).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained on 80% of the labelled positives."""
    docs = read_documents(spark, folder)
    model = quality_classifier.fit(docs, read_training_positives(spark, folder))
    return quality_classifier.classify(docs, model).select(
        "doc_id", held_out(CLASSIFIER_FOLDS).alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's sequence id and offset after packing into 2,048-token sequences."""
    return build_packing_manifest(read_documents(spark, folder))


def read_training_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids labelled as good, excluding those held out for classifier evaluation."""
    return read_labels(spark, folder).filter(
        (col("quality") == 1) & ~held_out(CLASSIFIER_FOLDS)
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each chunk's packed position, with a checksum instead of its token ids."""
    chunks = (
        packing.chunk_documents(docs)
        .withColumn("ids_crc32", crc32("tokens"))
        .drop("tokens")
    )
    return packing.pack_chunks(chunks, tie_break=["doc_id", "piece", "ids_crc32"])


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
