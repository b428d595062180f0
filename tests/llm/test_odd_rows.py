"""Tests for every operator and stage on nulls, duplicates, column collisions and empty tables."""

import re
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from cinestrata import llm
from cinestrata.llm import (
    bpe,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    queries,
    sharding,
    substring_dedup,
)
from cinestrata.llm.corpus import DOCUMENT_COLUMNS, read_documents
from cinestrata.llm.fingerprints import fingerprint
from cinestrata.runtime.actions import create_small_dataframe
from tests.comparing import assert_rows, run_subtests, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, paragraph

TWIN, OTHER, LONG = (paragraph(Random(size), size) for size in (30, 31, 30_000))
ROWS = [
    *(
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)
    ),
    *[(1, TWIN, "en", "a", len(TWIN))] * 2,
    (1, OTHER, "en", "a", len(OTHER)),
    *[(None, None, None, None, None)] * 2,
    (None, TWIN, "en", None, 0),
    (-(2**63), LONG, "", "", -1),
    (2**63 - 1, TWIN, "en", "b", None),
]

# Operator name -> (function, columns it adds or replaces).
OPERATORS = {
    "substring_dedup": (substring_dedup.remove_repeats, "n_removed removed_spans"),
    "line_dedup": (line_dedup.remove_lines, "n_lines n_dropped"),
    "jaccard_join": (jaccard_join.similarity_classes, "class_id n_links"),
    "language_model": (
        lambda docs: language_model.score_documents(docs, col("lang") == "en"),
        "n_tokens n_known train_tokens base_score score",
    ),
    "quality_rules": (
        lambda docs: quality_rules.apply_quality_rules(
            docs, quality_rules.fit_weights(docs, docs, bits=6)
        ),
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept log_ratio",
    ),
    "quality_classifier": (
        lambda docs: quality_classifier.classify(
            docs, quality_classifier.fit(docs, docs)
        ),
        "score predicted",
    ),
    "bpe": (bpe.round_trip, "token_ids decoded"),
    "fingerprints": (
        lambda docs: docs.withColumn("lanes", fingerprint(col("text"))),
        "lanes",
    ),
    "sharding": (
        lambda docs: sharding.assign_shards(docs, ["lang", "n_chars"], 4),
        "curve_index shard slot",
    ),
}

QUERIES = [
    queries.near_duplicate_classes,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.curve_shards,
    queries.token_round_trip,
    queries.fingerprint_edits,
    queries.shared_lines,
    queries.quality_scores,
    queries.packed_pieces,
]


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def corpus(request, spark, tmp_path_factory):
    """Write a test corpus and return its input directory and document rows."""
    input_dir = tmp_path_factory.mktemp("corpus")
    documents = create_small_dataframe(spark, request.param, DOCUMENT_COLUMNS).toArrow()
    label_values = pa.array([1, 1, 0, 1, None], pa.int32())
    labels = pa.table(
        {"doc_id": [1, 1, 1, None, 12], "quality": label_values, "toxic": label_values}
    )
    pq.write_table(documents, input_dir / "documents.parquet")
    pq.write_table(labels[: len(request.param)], input_dir / "labels.parquet")
    return str(input_dir), request.param


def with_conflicting_columns(docs):
    """Add a sentinel column for each column name in the package source, including temporary ones."""
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    names = set(re.findall(r'(?:alias|col|withColumn)\("([a-z_]+)"', source))
    names |= {f"_{name}" for name in re.findall(r'spare_name\(\w+, "(\w+)"', source)}
    extra_cols = sorted((names | {"row", "id", "_axis0"}) - set(docs.columns))
    return docs.withColumns(dict.fromkeys(extra_cols, lit("mine"))), extra_cols


def test_operators_preserve_rows_and_passthrough_columns(spark, subtests, corpus):
    input_dir, input_rows = corpus
    docs, extra_cols = with_conflicting_columns(read_documents(spark, input_dir))

    def check_operator(name):
        operator = OPERATORS[name][0]
        added_cols = OPERATORS[name][1].split()
        result_df = operator(docs)
        assert sorted(result_df.columns) == sorted({*docs.columns, *added_cols})
        output_rows = result_df.collect()
        assert Counter(row.doc_id for row in output_rows) == Counter(
            row[0] for row in input_rows
        )
        assert all(
            row[col_name] == "mine"
            for row in output_rows
            for col_name in set(extra_cols) - set(added_cols)
        )
        duplicates = [
            row for row in output_rows if (row.doc_id, row.n_chars) == (1, len(TWIN))
        ]
        if duplicates and name != "sharding":
            assert duplicates[0] == duplicates[1] and duplicates[0].text == TWIN

    run_subtests(subtests, OPERATORS, check_operator)


def test_queries_return_non_null_results_for_every_row(spark, subtests, corpus):
    input_dir, input_rows = corpus

    def check_query(query):
        result_df = query(spark, input_dir).drop("grown_shard")
        output_rows = result_df.filter(
            "piece = 0" if "piece" in result_df.columns else "true"
        ).collect()
        assert Counter(row.doc_id for row in output_rows) == Counter(
            row[0] for row in input_rows
        )
        assert all(None not in row[1:] for row in output_rows)

    run_subtests(subtests, QUERIES, check_query)


def test_packing_assigns_duplicates_distinct_positions_and_preserves_columns(
    spark, corpus
):
    chunks_df, extra_cols = with_conflicting_columns(
        packing.chunk_documents(read_documents(spark, corpus[0]))
    )
    packed_rows = packing.pack_chunks(chunks_df).collect()
    assert (
        len({(row.sequence_id, row.offset) for row in packed_rows})
        == len(packed_rows)
        == chunks_df.count()
    )
    assert all(
        row[col_name] == "mine" for row in packed_rows for col_name in extra_cols
    )


def test_stages_preserve_input_schema(spark, subtests, corpus):
    input_dir, input_rows = corpus
    docs, extra_cols = with_conflicting_columns(read_documents(spark, input_dir))
    stages = dict(corpus_pipeline.STAGES)

    def check_stage(name):
        result_df = stages[name](spark, docs, input_dir)
        if name == "packing":
            assert result_df.filter("piece = 0").count() == len(input_rows)
            return
        assert result_df.dtypes == docs.dtypes
        assert set(rows(result_df, *extra_cols)) <= {("mine",) * len(extra_cols)}
        duplicate_ids_df = result_df.filter(col("text") == TWIN).select("doc_id")
        if name == "line_dedup":
            assert_rows(result_df.drop(*extra_cols), input_rows)
        elif input_rows:
            expected_ids = {"jaccard_join": [1], "substring_dedup": [1, 1]}
            assert_rows(
                duplicate_ids_df, zip(expected_ids.get(name, [1, 1, None, 2**63 - 1]))
            )

    run_subtests(subtests, stages, check_stage)
