"""Exact top-k Jaccard similarity search that avoids comparing all overlapping sets.

Frequent members make almost every pair of sets a candidate. However, among equally sized sets that
all contain certain members, only the k + 1 smallest ids (the *representatives*) matter to a query
set that shares just those members: the others lose the tie-break. This is used in two steps:

* A set's few most frequent members form its *index*. Overlaps within both indexes are found through
  the representatives of each subset of an index.
* Any other overlap has its rarest member outside one of the two indexes. If that member is in few
  sets, they are paired directly. Otherwise it is *frequent*: sets are grouped by a *signature* of
  their frequent members, and only the representatives of each signature become candidates.

The first step gives each set a similarity threshold. In the second, two sets can share no more
members than either has from the rarest shared one onwards, which prunes most pairs before they are
generated.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    least,
    size,
    sort_array,
    transform,
    when,
)

from cinestrata.functions.digests import set_digest
from cinestrata.operators.ordering import RangeOrder, running_row_number
from cinestrata.operators.pairs import block_join
from cinestrata.operators.selection import top_per_group
from cinestrata.runtime.scratch import materialise

INDEX_SIZE = 5
FREQUENT_MEMBER_THRESHOLD = 128

_PAIR_COLUMNS = ["set_id", "size", "other_id", "other_size"]


def find_most_similar(
    members: DataFrame,
    k: int,
    min_shared: int = 1,
    index_size: int = INDEX_SIZE,
    frequency_threshold: int = FREQUENT_MEMBER_THRESHOLD,
) -> DataFrame:
    """Return the ``k`` most similar sets for each set, breaking ties by the smaller id.

    ``members`` has the integer columns ``set_id`` and ``member``. The result has the columns
    ``set_id``, ``place``, ``other_id``, ``shared`` and ``similarity``.
    """
    index_size = max(index_size, min_shared)
    members = indexed = materialise(members.distinct())
    sizes = members.groupBy("set_id").agg(count("*").alias("size"))
    all_indexed = sizes.filter(col("size") > index_size).isEmpty()
    if not all_indexed:
        frequencies = materialise(
            members.groupBy("member").agg(count("*").alias("popularity"))
        )
        members = materialise(members.join(frequencies, "member"))
        indexed = top_per_group(
            members, ["set_id"], [desc("popularity"), "member"], index_size
        )
    indexes = indexed.groupBy("set_id").agg(
        sort_array(collect_list("member")).alias("index")
    )
    sets = materialise(indexes.join(sizes, "set_id").filter(col("size") >= min_shared))

    top_matches = _top_k_by_similarity(
        _find_index_overlaps(sets, k, min_shared, index_size), k, min_shared
    )
    if not all_indexed:
        seeds = materialise(
            _top_k_by_similarity(
                _count_exact_overlaps(top_matches, members), k, min_shared
            )
        )
        thresholds = seeds.filter(col("place") == k).select(
            "set_id", col("similarity").alias("bar")
        )
        sets = sets.join(thresholds, "set_id", "left").fillna({"bar": 0.0})
        candidates = _find_candidates_outside_index(
            members, sets, k, min_shared, index_size, frequency_threshold
        )
        top_matches = _top_k_by_similarity(
            _count_exact_overlaps(candidates, members).union(
                seeds.select(*_PAIR_COLUMNS, "shared")
            ),
            k,
            min_shared,
        )
    return top_matches.select("set_id", "place", "other_id", "shared", "similarity")


def _top_k_by_similarity(overlaps: DataFrame, k: int, min_shared: int) -> DataFrame:
    shared = col("shared")
    scored = (
        overlaps.filter((col("set_id") != col("other_id")) & (shared >= min_shared))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max(shared).cast("int").alias("shared"))
        .withColumn("similarity", _jaccard(shared))
    )
    return top_per_group(scored, ["set_id"], [desc("similarity"), "other_id"], k)


def _jaccard(shared: Column) -> Column:
    return shared / (col("size") + col("other_size") - shared)


def _find_index_overlaps(
    sets: DataFrame, k: int, min_shared: int, index_size: int
) -> DataFrame:
    """Find pairs whose indexes overlap. ``shared`` counts only that overlap, a lower bound."""
    combinations_sql = ", ".join(
        f"array({', '.join(map(str, positions))})"
        for length in range(min_shared, index_size + 1)
        for positions in combinations(range(index_size), length)
    )
    valid_combinations = F.filter(
        expr(f"array({combinations_sql})"),
        lambda indices: array_max(indices) < size("index"),
    )
    subsets = transform(
        valid_combinations,
        lambda indices: transform(indices, lambda i: get("index", i)),
    )
    subsets_df = sets.select(
        "set_id", "size", explode(subsets).alias("subset")
    ).withColumns(
        # Strings sort and hash much faster than arrays.
        {"subset": col("subset").cast("string"), "shared": size("subset")}
    )
    return subsets_df.join(
        _select_representative_sets(subsets_df, "subset", k), "subset"
    ).drop("subset")


def _find_candidates_outside_index(
    members: DataFrame,
    sets: DataFrame,
    k: int,
    min_shared: int,
    index_size: int,
    frequency_threshold: int,
) -> DataFrame:
    """Find pairs sharing a member outside either index that may reach the query set's threshold."""
    frequency_order = RangeOrder(members, [-col("popularity"), "member"], ["set_id"])
    ranked = materialise(
        frequency_order.scan(members, rank=running_row_number()).join(sets, "set_id")
    )
    is_frequent = col("popularity") > frequency_threshold
    rank = col("rank")
    signature = set_digest("member").alias("lineup")
    signatures = ranked.filter(is_frequent).groupBy("set_id", "size").agg(signature)
    representatives = top_per_group(signatures, ["lineup", "size"], ["set_id"], k + 1)
    candidates = materialise(
        ranked.filter(~is_frequent)
        .unionByName(
            ranked.filter(is_frequent).join(representatives, "set_id", "left_semi")
        )
        .select("member", "set_id", "size", "rank")
        .toDF("member", "other_id", "other_size", "other_rank")
    )
    queries = ranked.filter((rank >= min_shared) & (rank / col("size") >= col("bar")))
    outside_query_index, outside_candidate_index = (
        block_join(
            queries.filter(query_filter),
            candidates.filter(candidate_filter),
            "member",
            "set_id",
            "other_id",
        )
        for query_filter, candidate_filter in (
            (rank > index_size, col("other_rank") >= min_shared),
            (rank <= index_size, col("other_rank") > index_size),
        )
    )
    return outside_query_index.unionByName(outside_candidate_index).filter(
        _jaccard(least("rank", "other_rank")) >= col("bar")
    )


def _count_exact_overlaps(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Count each distinct pair's ``shared`` members by looking up those of its smaller set."""
    is_smaller = col("size") <= col("other_size")
    ids_by_size = {
        "small": when(is_smaller, col("set_id")).otherwise(col("other_id")),
        "large": when(is_smaller, col("other_id")).otherwise(col("set_id")),
    }
    memberships = members.select("set_id", "member")
    return (
        pairs.filter(col("set_id") != col("other_id"))
        .select(*_PAIR_COLUMNS)
        .distinct()
        .withColumns(ids_by_size)
        .join(memberships.toDF("small", "member"), "small")
        .join(memberships.toDF("large", "member"), ["large", "member"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
    )


def _select_representative_sets(sets: DataFrame, key: str, k: int) -> DataFrame:
    """Return the k + 1 smallest ids per ``key`` and size; one may be the query set itself."""
    representatives = top_per_group(sets, [key, "size"], ["set_id"], k + 1)
    return representatives.select(key, "set_id", "size").toDF(
        key, "other_id", "other_size"
    )
