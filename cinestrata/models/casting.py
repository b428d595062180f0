"""Recommend stars to directors based on the co-stars of stars they have already cast.

A path runs from a director, through a known (previously cast) star and one of that star's titles,
to a candidate. Its score is the known star's credit count with the director, times the square root
of the ratio of the candidate's popularity to the known star's, regardless of cast size. Only a
candidate's best path counts, which allows pruning without approximation: for a director with n
known stars, only the k + n most credited stars of a title, or co-stars of a star, can be
recommended. A few cheap probe paths also set a score threshold (``bar``) for each director, and
paths below it are pruned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    sqrt,
    struct,
    zeroifnull,
)

from cinestrata.models.features import is_held_out
from cinestrata.models.store import ModelStore
from cinestrata.operators.ordering import (
    RangeOrder,
    add_row_numbers,
    running_row_number,
)
from cinestrata.operators.pairs import block_join
from cinestrata.operators.selection import filter_not_null, top_per_group
from cinestrata.operators.skew import prepare_for_skew_join
from cinestrata.runtime.scratch import replace_checkpoint, materialise
from cinestrata.sources.catalog import Catalog

PAIR_KEY = ["director_id", "star_id"]
# Co-stars probed per known star to set the score threshold. Does not affect the recommendations.
PROBE_COSTARS = 3
# The first tier contains the ranks that fit in this many bits.
_FIRST_TIER_BITS = 4


def recommend_stars(catalog: Catalog, store: ModelStore, k: int = 10) -> DataFrame:
    """Recommend ``k`` stars each director has not cast, falling back to the most credited stars."""
    credits = materialise(
        filter_not_null(catalog.links("star", "director_id"), "director_id").distinct()
    )
    training = credits.filter(~is_held_out("media_id"))
    known_pairs = materialise(
        training.groupBy(*PAIR_KEY).agg(count("*").alias("credits"))
    )
    depths = materialise(
        known_pairs.groupBy("director_id").agg((count("*") + k).alias("depth"))
    )
    popularity = materialise(
        training.groupBy("star_id").agg(count("*").alias("popularity"))
    )

    baseline = materialise(
        _select_top_unseen(_get_popularity_fallback(popularity, depths), known_pairs, k)
    )
    costar_candidates = _score_candidates(
        known_pairs.join(depths, "director_id"), training, popularity, k
    )
    recommendations = store.save_table(
        "recommendations",
        _select_top_unseen(
            costar_candidates.union(baseline.drop("place")), known_pairs, k
        ),
    )

    held_out = credits.filter(is_held_out("media_id")).select(*PAIR_KEY).distinct()

    def count_hits(predictions: DataFrame) -> DataFrame:
        return predictions.join(held_out, PAIR_KEY, "left_semi").agg(
            count("*").alias("hits")
        )

    store.report(
        count_hits(recommendations).withColumn(
            "baseline_hits", count_hits(baseline).scalar()
        )
    )
    return recommendations


def _score_candidates(
    known_pairs: DataFrame, training: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return a scored superset of each director's top candidates.

    Each known star is expanded to all of their titles, unless the title count exceeds the number
    of candidates the director needs. In that case the star's co-stars are ranked once and reused
    for all directors. Both strategies produce the same scores.
    """
    links = training.select("media_id", "star_id")
    candidate_weights = popularity.select("star_id", sqrt("popularity")).toDF(
        "candidate", "appeal"
    )
    ranked_casts = _rank_candidates(
        links.toDF("media_id", "candidate").join(candidate_weights, "candidate"),
        "media_id",
    )
    affinity = col("credits") / sqrt("popularity")
    top_costars = materialise(_find_top_costars(ranked_casts))
    known_pairs = _prune_known_stars(
        known_pairs.join(popularity, "star_id").withColumn("trust", affinity),
        top_costars,
        k,
    )
    exceeds_depth = col("popularity") > col("depth")
    score = col("trust") * col("appeal")

    titles = (
        known_pairs.filter(~exceeds_depth)
        .join(top_costars, "star_id")
        .filter(score >= col("bar"))
        .groupBy("director_id", "depth", "bar", "media_id")
        .agg(F.max("trust").alias("trust"))
    )
    star_depths = (
        known_pairs.filter(exceeds_depth)
        .groupBy("star_id")
        .agg(F.max("depth").alias("depth"))
    )
    costar_pairs = _join_top_ranked(
        links.join(prepare_for_skew_join(star_depths), "star_id"),
        "star_id",
        ranked_casts,
        ["media_id"],
    )
    ranked_costars = _rank_candidates(
        costar_pairs.select("star_id", "candidate", "appeal").distinct(), "star_id"
    )
    path_columns = ("director_id", "candidate", score, "bar")
    by_title = _join_top_ranked(titles, "director_id", ranked_casts, ["media_id"])
    by_star = _join_top_ranked(
        known_pairs.filter(exceeds_depth), "director_id", ranked_costars, ["star_id"]
    )
    paths = (
        by_title.select(*path_columns)
        .union(by_star.select(*path_columns))
        .toDF(*PAIR_KEY, "score", "bar")
    )
    return paths.filter(col("score") >= col("bar")).drop("bar")


def _find_top_costars(ranked_casts: DataFrame) -> DataFrame:
    """For each title and star, return the co-star with the highest ``appeal`` as ``candidate``."""
    cast_members = ranked_casts.select("media_id", "candidate", "rank").toDF(
        "media_id", "star_id", "own_rank"
    )
    return (
        cast_members.join(ranked_casts.filter(col("rank") <= 2), "media_id")
        .filter((col("rank") == 1) != (col("own_rank") == 1))
        .select("media_id", "star_id", "candidate", "appeal")
    )


def _prune_known_stars(
    known_pairs: DataFrame, top_costars: DataFrame, k: int
) -> DataFrame:
    """Keep the known stars with a path that meets their director's score threshold, ``bar``.

    The threshold is the k-th best score among eligible probed candidates, or 0 if fewer than k
    were found.
    """
    probes = (
        top_per_group(
            top_costars, ["star_id"], [desc("appeal"), "candidate"], PROBE_COSTARS
        )
        .groupBy("star_id")
        .agg(collect_set(struct("candidate", "appeal")).alias("scouted"))
    )
    known_pairs = materialise(
        known_pairs.join(prepare_for_skew_join(probes), "star_id", "left")
    )
    paths = known_pairs.select("director_id", "trust", inline("scouted"))
    paths = paths.select("director_id", "candidate", col("trust") * col("appeal"))
    kth_best = _select_top_unseen(
        paths.toDF(*PAIR_KEY, "score"), known_pairs, k
    ).filter(col("place") == k)
    thresholds = materialise(kth_best.select("director_id", col("score").alias("bar")))
    max_score = col("trust") * array_max("scouted.appeal")
    return replace_checkpoint(
        known_pairs,
        known_pairs.select(
            *PAIR_KEY, "depth", "popularity", "trust", max_score.alias("reach")
        )
        .join(thresholds, "director_id", "left")
        .fillna({"bar": 0.0})
        .filter(col("reach") >= col("bar"))
        .drop("reach"),
    )


def _rank_candidates(candidates: DataFrame, key: str) -> DataFrame:
    """Add a 1-based ``rank`` within each key, ordered by descending ``appeal``."""
    checkpoint = materialise(candidates)
    ordering = RangeOrder(checkpoint, [-col("appeal"), "candidate"], [key])
    return replace_checkpoint(
        checkpoint, ordering.scan(checkpoint, rank=running_row_number())
    )


def _get_popularity_fallback(popularity: DataFrame, depths: DataFrame) -> DataFrame:
    """Return the most credited stars for every director, with negative scores below any path's."""
    ranked_stars = add_row_numbers(popularity, [desc("popularity"), "star_id"], "rank")
    candidates = _join_top_ranked(depths, "director_id", ranked_stars, [])
    return candidates.select(*PAIR_KEY, (-1 / col("popularity")).alias("score"))


def _join_top_ranked(
    left: DataFrame, left_id_col: str, ranked: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each left row to the ranked rows whose ``rank`` is at most its ``depth``.

    Ranks are bucketed into tiers that double in size after the first. Beyond the first tier, a
    left row therefore matches at most twice the rows it needs, and hot tiers are spread across
    tasks. Left rows are only exploded into the tiers that exist for their join key.
    """

    def rank_to_tier(rank: str | Column) -> Column:
        return greatest(length(F.bin(rank)) - _FIRST_TIER_BITS, lit(0))

    def add_tier_key(df: DataFrame, tier: Column) -> DataFrame:
        return df.withColumn("tier", tier).withColumn(
            "tier", struct(*join_keys, "tier")
        )

    left = materialise(left)
    last_tier = rank_to_tier("depth")
    if join_keys:
        multi_tier_keys = (
            ranked.filter(rank_to_tier("rank") > 0)
            .groupBy(*join_keys)
            .agg(rank_to_tier(F.max("rank")).alias("last"))
        )
        left = left.join(materialise(multi_tier_keys), join_keys, "left")
        last_tier = least(last_tier, zeroifnull("last"))
    tiered_left = add_tier_key(left, explode(sequence(lit(0), last_tier))).drop("last")
    tiered_right = add_tier_key(ranked, rank_to_tier("rank")).drop(*join_keys)
    return block_join(tiered_left, tiered_right, "tier", left_id_col, "rank").filter(
        col("rank") <= col("depth")
    )


def _select_top_unseen(
    candidates: DataFrame, known_pairs: DataFrame, k: int
) -> DataFrame:
    scores = candidates.groupBy(*PAIR_KEY).agg(F.max("score").alias("score"))
    unseen = scores.join(known_pairs, PAIR_KEY, "left_anti")
    top_k = top_per_group(unseen, ["director_id"], [desc("score"), "star_id"], k)
    return top_k.select("director_id", "place", "star_id", "score")
