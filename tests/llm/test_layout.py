"""Tests for Hilbert curve sharding and document fingerprints."""

from itertools import product
from random import Random
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit

from cinestrata.llm import sharding
from cinestrata.llm.fingerprints import (
    FINGERPRINT_DIMENSIONS,
    add,
    as_hex,
    fingerprint,
    tanimoto_similarity,
    subtract,
    update,
    with_next_text,
)
from cinestrata.runtime.actions import create_small_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.corpora import column, make_documents_df


@pytest.mark.parametrize("axes, bits", [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    grid_df = create_small_dataframe(
        spark, cells, ", ".join(f"{axis} int" for axis in axes)
    )
    index_col = sharding.hilbert_index([col(axis) for axis in axes], bits).alias(
        "place"
    )
    indices, path = zip(*rows(grid_df.select(index_col, array(*axes))))
    assert indices == tuple(range(len(cells)))
    for cell, next_cell in zip(path, path[1:]):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_files_can_be_pruned_by_each_skewed_dimension(spark, tmp_path):
    rng = Random(1)
    records = [
        (i, f"s{rng.paretovariate(1):012.4f}", rng.expovariate(1)) for i in range(4096)
    ]
    df = create_small_dataframe(
        spark, records, "doc_id bigint, source string, size double"
    )
    sharded_df = sharding.assign_shards(df, ["source", "size"], shards=4)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=64)
    files = [
        pq.read_table(path).to_pydict() for path in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(files) == 64
    for col_index, name in ((1, "source"), (2, "size")):
        requires_scan = (
            min(f[name]) <= row[col_index] <= max(f[name])
            for f in files
            for row in records[:50]
        )
        assert mean(requires_scan) < 0.25


@pytest.mark.parametrize("count", [3, 1003])
def test_shards_are_balanced_with_skewed_and_null_keys(spark, count):
    df = spark.range(count).selectExpr(
        "id AS doc_id", "if(id = 1, 'en', null) AS lang", "7 AS n"
    )
    sharded_df = sharding.assign_shards(df, ["lang", "n"], shards=8)
    assignments = rows(sharded_df, "shard", "slot")
    sizes = [
        sum(shard == assigned_shard for assigned_shard, _ in assignments)
        for shard in range(8)
    ]
    assert sum(sizes) == count and max(sizes) - min(sizes) == 1
    assert assignments == [
        (shard, slot) for shard in range(8) for slot in range(sizes[shard])
    ]


def test_fingerprints_ignore_paragraph_order_but_not_counts(spark):
    texts = ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\nB", "a b", "", None]
    fingerprints_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "print", as_hex(fingerprint(col("text")))
    )
    actual = column(fingerprints_df, "print")
    assert (
        actual[0] == actual[1]
        and actual[5] == actual[6] == "0" * 8 * FINGERPRINT_DIMENSIONS
    )
    assert len(set(actual.values())) == 5


def test_incremental_update_matches_recomputed_fingerprint(spark):
    old = fingerprint(lit("a\nb\nc\nb"))
    new = fingerprint(lit("d\nb\na"))
    updated = update(old, deleted=lit("b\nc"), inserted=lit("d"))
    assert_rows(
        spark.range(1).select(updated == new, tanimoto_similarity(updated, new)),
        [(True, 1.0)],
    )


def test_fingerprint_arithmetic_wraps_on_int32_overflow(spark):
    int32_limits = lit([2**31 - 1, -(2**31)])
    delta = lit([1, -1])
    total = add(int32_limits, delta)
    result_df = spark.range(1).select(
        as_hex(total), subtract(total, delta) == int32_limits
    )
    assert_rows(result_df, [("800000007fffffff", True)])


def test_tanimoto_similarity_approximates_paragraph_jaccard(spark):
    texts = {
        shift: "\n".join(map(str, range(shift, shift + 100)))
        for shift in (1, 20, 60, 100)
    }
    baseline = fingerprint(lit("\n".join(map(str, range(100)))))
    similarity_df = make_documents_df(spark, texts).withColumn(
        "alike", tanimoto_similarity(baseline, fingerprint(col("text")))
    )
    for shift, estimate in column(similarity_df, "alike").items():
        assert estimate < 1 and estimate == pytest.approx(
            (100 - shift) / (100 + shift), abs=0.12
        )


@pytest.mark.parametrize("count", [1, 2, 700])
def test_with_next_text_crosses_range_boundaries(spark, count):
    ids = sorted(Random(count).sample(range(-(10**15), 10**15), count))
    result_df = with_next_text(
        make_documents_df(spark, {doc_id: str(doc_id) for doc_id in ids})
    )
    assert column(result_df, "next_text") == dict(zip(ids, map(str, ids[1:] + ids[:1])))


def test_with_next_text_orders_null_ids_last_and_duplicates_consecutively(spark):
    result_df = with_next_text(
        make_documents_df(spark, [(None, "z"), (2, None), (1, "a"), (1, "a")])
    )
    assert_rows(
        result_df, [(1, "a", "a"), (1, "a", ""), (2, "", "z"), (None, "z", "a")]
    )
