"""Tests for queries on the sample corpus against SQL, brute-force results and held-out labels."""

import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinestrata.llm import queries, sql
from tests.llm import brute


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(Path(sample_dir, "documents.parquet")).to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="module")
def quality(sample_dir):
    table = pq.read_table(Path(sample_dir, "labels.parquet")).to_pydict()
    return dict(zip(table["doc_id"], table["quality"]))


@pytest.fixture
def by_id(spark, sample_dir, texts):
    """Return a query runner that asserts the schema and one row per document, and keys rows by ID."""

    def run_query(query, expected_schema):
        result_df = query(spark, sample_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        rows = result_df.collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return {row.doc_id: row for row in rows}

    return run_query


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.shared_lines, sql.SHARED_LINES),
    ],
    ids=["repeated_passages", "shared_lines"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(sample_dir, "documents.parquet"))
        )
        expected = pa.table(connection.sql(statement)).sort_by("doc_id")
    actual = query(spark, sample_dir).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()
    assert any(actual.column(2).to_pylist())


def test_quality_verdicts_report_exact_stats_and_keep_high_quality_documents(
    by_id, texts, quality
):
    rows = by_id(
        queries.quality_verdicts,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, log_ratio double",
    )
    for doc_id, text in texts.items():
        assert brute.compute_text_stats(text).items() <= rows[doc_id].asDict().items()
    base_passed_ids = [doc_id for doc_id in quality if not rows[doc_id].base_failed]
    assert (
        mean(rows[doc_id].kept for doc_id in base_passed_ids if quality[doc_id]) > 0.97
    )
    assert (
        mean(rows[doc_id].kept for doc_id in base_passed_ids if not quality[doc_id])
        < 0.1
    )


def test_curve_shards_have_balanced_row_counts(by_id, texts):
    rows = by_id(
        queries.curve_shards,
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,"
        " grown_shard int, curve_index bigint",
    )
    for doc_id, text in texts.items():
        assert rows[doc_id][1:4] == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "rows",
        )
    sizes = Counter(row.shard for row in rows.values())
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assignments = sorted(
        (row.shard, row.slot, row.curve_index) for row in rows.values()
    )
    assert [entry[:2] for entry in assignments] == [
        (s, i) for s in range(8) for i in range(sizes[s])
    ]
    assert [entry[2] for entry in assignments] == sorted(
        entry[2] for entry in assignments
    )


def test_token_round_trip_matches_reference_tokenizer(by_id, texts):
    rows = by_id(
        queries.token_round_trip,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    for doc_id, text in texts.items():
        token_ids = brute.token_ids(text)
        expected = (
            len(token_ids),
            brute.digest(",".join(map(str, token_ids))),
            brute.digest(text),
        )
        assert rows[doc_id][1:] == expected


def test_near_duplicate_classes_match_brute_force(by_id, texts):
    rows = by_id(
        queries.near_duplicate_classes, "doc_id bigint, class_id bigint, n_links bigint"
    )
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == brute.jaccard_classes(
        texts
    )


def test_fingerprint_similarity_is_higher_for_edited_text_than_next_text(by_id, texts):
    rows = by_id(
        queries.fingerprint_edits,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,"
        " edited_fingerprint string, near_edited double, near_next double",
    )
    doc_ids, fingerprint_pairs = sorted(texts), set()
    for doc_id, next_id in zip(doc_ids, doc_ids[1:] + doc_ids[:1]):
        text, half_length, row = texts[doc_id], len(texts[doc_id]) // 2, rows[doc_id]
        edited_text = text[: len(text) - half_length] + texts[next_id][:half_length]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            brute.digest(edited_text),
        )
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        for content, fingerprint in (
            (text, row.fingerprint),
            (edited_text, row.edited_fingerprint),
        ):
            fingerprint_pairs.add(
                (tuple(sorted(filter(None, content.split("\n")))), fingerprint)
            )
    assert (
        len(fingerprint_pairs)
        == len(dict(fingerprint_pairs))
        == len({fingerprint for _, fingerprint in fingerprint_pairs})
    )
    edited_similarity, next_similarity = (
        mean(row[i] for row in rows.values()) for i in (-2, -1)
    )
    assert edited_similarity > 4 * next_similarity


def test_language_model_scores_match_kneser_ney_and_beat_unigram_baseline(by_id, texts):
    rows = by_id(
        queries.language_model_scores,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double",
    )
    model = brute.KneserNey(
        [text for i, text in texts.items() if not is_held_out(i, 10)], 3
    )
    for doc_id, text in texts.items():
        expected = {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id, 10),
            **model.scores(text),
        }
        assert rows[doc_id].asDict() == pytest.approx(expected, rel=1e-9)
    held_out_rows = [row for row in rows.values() if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_packed_pieces_cover_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, texts
):
    result_df = queries.packed_pieces(spark, sample_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,"
        " sequence_id bigint, offset bigint"
    )
    rows, expected = result_df.collect(), []
    for doc_id, text in texts.items():
        token_ids = [*brute.token_ids(text), 0]
        chunk_ends = range(len(token_ids), 0, -2048)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            expected.append((doc_id, chunk_index, start, end - start, checksum))
    assert sorted(row[:5] for row in rows) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1


def test_quality_scores_predict_held_out_labels(by_id, quality):
    rows = by_id(
        queries.quality_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    for doc_id, row in rows.items():
        assert row.held_out == is_held_out(doc_id, 5)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out_rows = [
            rows[i] for i in quality if rows[i].held_out and quality[i] == label
        ]
        assert mean(row.predicted == label for row in held_out_rows) >= 0.9
