from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lag,
    row_number,
    spark_partition_id,
)

from cinestrata.operators import constraints, keys, ordering, quantiles
from cinestrata.operators.pairs import generate_unordered_pairs
from cinestrata.operators.similarity import find_most_similar
from cinestrata.runtime.actions import create_small_dataframe
from tests.comparing import assert_rows, rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 2,000 rows, about half with a null team, with ties and nulls in key and value."""
    rng = Random(1)
    data = [
        (
            row_id,
            rng.choice([None, rng.choice(["", "é", "b", f"g{row_id}"])]),
            rng.choice([None, -1, 3, 2**31 - 1]),
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for row_id in range(2000)
    ]
    schema = "id bigint, team string, key int, value int"
    return create_small_dataframe(spark, data, schema).repartition(5)


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_contiguous_across_partitions(skewed, many_partitions):
    order = [desc_nulls_last("key"), "team", "id"]
    numbered_df = ordering.add_row_numbers(skewed, order, "n", after=2**40)
    expected_col = row_number().over(Window.orderBy(*order)) + 2**40
    assert len(numbered_df.inputFiles()) == 8
    assert_rows(numbered_df, rows(skewed.withColumn("n", expected_col)))


@pytest.mark.parametrize("group", [[], ["team"]])
def test_range_scans_match_window_functions(skewed, group):
    order = ordering.RangeOrder(skewed, ["key", "id"], group)
    result = order.scan(
        skewed,
        n=ordering.running_row_number(),
        total=ordering.running_sum("value"),
        low=ordering.running_min("value"),
        before=order.previous("id", "value"),
    )
    window = Window.partitionBy(*group).orderBy("key", "id")
    expected_cols = (
        row_number(),
        F.sum("value"),
        F.min("value"),
        lag("id"),
        lag("value"),
    )
    assert_rows(
        result.select(
            "id", "n", "total", "low", col("before.id").alias("b"), "before.value"
        ),
        rows(skewed.select("id", *(column.over(window) for column in expected_cols))),
    )


@pytest.mark.parametrize("sampled", ["team = 'b'", "false"])
def test_range_scan_is_correct_with_unrepresentative_boundaries(skewed, sampled):
    order = ordering.RangeOrder(skewed.filter(sampled), ["id"], ["team"])
    expected_col = row_number().over(Window.partitionBy("team").orderBy("id"))
    assert_rows(
        order.scan(skewed, n=ordering.running_row_number()),
        rows(skewed.withColumn("n", expected_col)),
    )


def test_skewed_group_is_spread_across_partitions(skewed, many_partitions):
    result = ordering.RangeOrder(skewed, ["id"], ["team"]).scan(
        skewed, n=ordering.running_row_number()
    )
    assignments = rows(result.select("team", "n", spark_partition_id()))
    assert (
        len({partition_id for team, _, partition_id in assignments if team is None})
        >= 5
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(
    spark, skewed, many_partitions
):
    numbered_df = ordering.add_row_numbers(skewed, ["key", "id"], "n")
    order = ordering.RangeOrder(numbered_df, ["n"], ["team"])
    result = order.scan(numbered_df, in_team=ordering.running_row_number())
    expected = sorted(result.collect(), key=lambda row: row.id)

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect(), key=lambda row: row.id) == expected


def test_trailing_windows_span_block_boundaries(spark):
    numbered_df = spark.range(1, 60).selectExpr(
        "id % 2 AS team", "id div 2 AS n", "id * id AS value"
    )

    def build_columns(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-2, 0))}

    assert_rows(
        ordering.with_trailing_window(
            numbered_df, ["team"], "n", 2, build_columns, block_rows=4
        ),
        rows(
            numbered_df.withColumns(
                build_columns(Window.partitionBy("team").orderBy("n"))
            )
        ),
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 2]),
            st.integers(-(2**31), 2**31 - 1) | st.integers(65_534, 65_538),
            st.integers(1, 4),
        ),
        min_size=12,
    )
)
def test_weighted_quantiles_match_numpy(spark, weighted_rows):
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    df = create_small_dataframe(
        spark, [*weighted_rows, (3, None, 1)], "team int, value int, weight int"
    )
    values_by_team = {}
    for team, value, weight in weighted_rows:
        values_by_team.setdefault(team, []).extend([value] * weight)
    assert_rows(
        quantiles.exact_quantiles(df, ["team"], "value", probabilities, "weight"),
        (
            (team, *np.quantile(values, list(probabilities.values())))
            for team, values in values_by_team.items()
        ),
    )


@pytest.mark.parametrize("largest", [100, 2**31 - 1])
def test_median_handles_narrow_and_wide_value_ranges(spark, largest):
    values = [(1, 2), (1, 5), (1, 6), (1, largest), (2, None)]
    df = create_small_dataframe(spark, values, "team int, value int")
    summary_df = quantiles.aggregate_with_median(df, ["team"], [count("*")], "value")
    assert_rows(summary_df, [(1, 4, 5.5), (2, 1, None)])


@few_examples
@given(
    st.lists(st.sampled_from([None, "", "a", "A", "a ", "b", "old"]), min_size=5),
    st.integers(1, 7),
)
def test_surrogate_keys_do_not_depend_on_partitioning(spark, names, num_partitions):
    df = create_small_dataframe(
        spark, enumerate(names), "pos int, name string"
    ).repartition(num_partitions)
    existing_df = create_small_dataframe(spark, [(40, "old")], "id bigint, name string")
    new_names = dict.fromkeys(name for name in names if name not in (None, "old"))
    assert_rows(
        keys.assign_surrogate_keys(df, "name", ["pos"], existing_df),
        enumerate(new_names, 41),
    )


def test_lookups_do_not_duplicate_rows(spark):
    names_df = create_small_dataframe(
        spark, zip(["once", "twice", "never", None]), "name string"
    )
    dimension_df = create_small_dataframe(
        spark,
        [(1, "once"), (3, "twice"), (2, "twice"), (4, None)],
        "id bigint, name string",
    )
    unmatched = [("never", None), (None, None)]
    assert_rows(
        keys.lookup_or_null(names_df, dimension_df, "name", "found"),
        [("once", 1), ("twice", None), *unmatched],
    )
    assert_rows(
        keys.lookup_min_id(names_df, dimension_df, ["name"], "found"),
        [("once", 1), ("twice", 2), *unmatched],
    )


def test_constraints_detect_violations(spark):
    df = create_small_dataframe(
        spark, [(1, 5), (1, 5), (2, None), (3, None), (4, 2**31)], "a int, b bigint"
    )
    assert_rows(
        constraints.primary_key_violations(df, ["a", "b"]),
        [
            (1, 5, 2, "repeated"),
            (2, None, 1, "null_in_key"),
            (3, None, 1, "null_in_key"),
        ],
    )
    assert_rows(constraints.unique_violations(df, ["b"]), [(5, 2)])
    assert_rows(
        constraints.foreign_key_violations(df, "b", spark.range(9)), [(2**31, 1)]
    )
    violations_df = constraints.find_type_violations(df, ["a"], {"b": "int"})
    assert_rows(violations_df, [(4, "b", "int", "2147483648")])


def test_tiled_pairs_are_complete_and_distinct(spark):
    groups = {1: range(23), 2: range(20, 23), 3: [5]}
    members_df = create_small_dataframe(
        spark,
        ((group, m) for group, members in groups.items() for m in members),
        "g int, m int",
    )
    assert_rows(
        generate_unordered_pairs(members_df, "g", "m", block_size=4),
        (
            (group, *pair)
            for group, members in groups.items()
            for pair in combinations(members, 2)
        ),
    )


@pytest.mark.parametrize(
    ("index_size", "min_shared", "famous_above"),
    [(2, 2, 20), (2, 2, 0), (3, 1, 99), (7, 2, 20)],
)
def test_most_similar_matches_brute_force(spark, index_size, min_shared, famous_above):
    rng = Random(index_size)
    sets = [{0, 1, *rng.sample(range(2, 14), rng.randint(0, 5))} for _ in range(40)]
    sets += [set(rng.sample(range(14), rng.randint(1, 6))) for _ in range(30)]
    sets += [set(range(4, 10))] * 9
    rng.shuffle(sets)
    expected = []
    for left_id, left in enumerate(sets):
        ranked = sorted(
            (-len(left & right) / len(left | right), right_id, len(left & right))
            for right_id, right in enumerate(sets)
            if right_id != left_id and len(left & right) >= min_shared
        )
        expected += [
            (left_id, rank, right_id, overlap, -negated_jaccard)
            for rank, (negated_jaccard, right_id, overlap) in enumerate(ranked[:3], 1)
        ]
    members = (
        (set_id, member)
        for set_id, member_set in enumerate(sets)
        for member in member_set
    )
    df = create_small_dataframe(spark, members, "set_id bigint, member bigint")
    assert_rows(
        find_most_similar(df, 3, min_shared, index_size, famous_above), expected
    )


def test_most_similar_avoids_quadratic_self_join_on_frequent_members(spark):
    # Eight recurring stars appear in all 20,000 episodes; each guest appears in two consecutive ones.
    member_expr = "explode(concat(sequence(-8L, -1L), array(id div 2))) AS member"
    episodes_df = spark.range(20_000).selectExpr("id AS set_id", member_expr)
    expected = [(episode, 1, episode ^ 1, 9, 1.0) for episode in range(20_000)]
    expected += [
        (episode, 2, 2 if episode < 2 else 0, 8, 0.8) for episode in range(20_000)
    ]
    assert_rows(find_most_similar(episodes_df, 2, min_shared=2), expected)
