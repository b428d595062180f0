"""Exact similarity bounds that avoid pairwise comparison within hot MinHash buckets.

A bucket is *hot* (``crowded``) if its total weight exceeds the block size, which has two causes.
Boilerplate makes otherwise distinct texts collide; ``prune_hot_buckets`` proves that these do not
match. A large group of near-duplicates shares most of its buckets; ``find_cliques`` proves that the
closest ones match. Both use each text's full n-gram set. Unresolved pairs still need verification.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    mode,
    pmod,
    when,
    xxhash64,
)

from cinestrata.llm import arrays
from cinestrata.llm.shingles import SimilarityConfig, build_shingle_sets
from cinestrata.runtime.scratch import replace_checkpoint, materialise, release

# A text's node id, the root node it is connected to, and its link count.
LINK_SCHEMA = "node bigint, root bigint, links bigint"

_DISTANCE_SCHEMA = "node bigint, home int, copies bigint, drift double"
_MULTIPLE_NODES = -1
_ROUNDING_MARGIN = 1e-9


def prune_hot_buckets(
    homes: DataFrame, hot_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``homes`` with each text removed from the buckets where it cannot have a match.

    ``hot_texts`` holds the text of every member of a hot bucket. For threshold ``t``, two matching
    texts share at least ``2t / (1 + t)`` of the smaller one's n-grams. A text is flagged ``aloof``
    if a smaller fraction occurs in other hot texts, so no two flagged texts match. A flagged text
    stays in a bucket only if it could reach the threshold with the smallest unflagged text there,
    or if the bucket contains a text outside ``hot_texts``.

    Texts are also reassigned to the most common home group among the hot texts in their buckets,
    which co-locates near-duplicates.
    """
    threshold = similarity.threshold - _ROUNDING_MARGIN
    size, common = col("size"), col("common")
    ngram_counts = materialise(_count_shared_ngrams(hot_texts, similarity.ngram))
    entries = (
        homes.join(ngram_counts, "node", "left")
        .withColumn(
            "aloof", ((1 + threshold) * common < 2 * threshold * size).eqNullSafe(True)
        )
        .withColumn("bucket", explode("buckets"))
    )
    bucket_stats = materialise(
        entries.filter(~col("aloof"))
        .groupBy("bucket")
        .agg(
            F.min(size).alias("smallest"),
            bool_or(~col("crowded")).alias("has_stranger"),
            mode(when(col("crowded"), col("home")), deterministic=True).alias(
                "prevailing"
            ),
        )
    )
    min_size = col("smallest")
    can_match = (common >= threshold * size) & (
        common >= threshold * (size + min_size - common)
    )
    pruned = materialise(
        entries.join(bucket_stats, "bucket", "left")
        .filter(~col("aloof") | col("has_stranger") | can_match)
        .groupBy("node", "weight", "crowded", "aloof")
        .agg(
            coalesce(mode("prevailing", deterministic=True), F.min("home")).alias(
                "home"
            ),
            collect_list("bucket").alias("buckets"),
        )
    )
    release(ngram_counts, bucket_stats)
    return pruned


def find_cliques(
    homes: DataFrame,
    hot_texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    count_links: bool,
) -> DataFrame:
    """Return the provably linked texts of oversized home groups, as ``LINK_SCHEMA`` rows.

    Take any n-gram set as a centre, and let ``t`` be the threshold. A text with ``m`` missing and
    ``e`` extra n-grams has the distance (``drift``) ``(m + t * e) / len(centre)``. Two texts share
    at least ``len(centre) - m1 - m2`` of at most ``len(centre) + e1 + e2`` n-grams, so they match
    if their distances sum to ``1 - t`` or less. A poor centre only makes the clique smaller.

    Texts within half that bound all match each other, which gives their link counts. If
    ``count_links`` is false, each text only has to match the one nearest to the centre.
    """
    hot_nodes = homes.filter("crowded")
    oversized = find_oversized_groups(hot_nodes, block_bytes)
    assignments = hot_nodes.join(oversized, "home").select(
        "node", "home", group_split_id().alias("part")
    )
    members = hot_texts.join(assignments, "node")
    centres = materialise(
        members.filter(col("part") == 0)
        .groupBy("home")
        .applyInArrow(
            lambda split: _find_majority_ngrams(split, similarity.ngram),
            "home int, centre binary",
        )
    )
    split_centres = replace_checkpoint(
        centres, members.select("home", "part").distinct().join(centres, "home")
    )
    distances = replace_checkpoint(
        split_centres,
        members.groupBy("home", "part")
        .cogroup(split_centres.groupBy("home", "part"))
        .applyInArrow(
            lambda split, centre: _compute_centre_distances(split, centre, similarity),
            _DISTANCE_SCHEMA,
        ),
    )

    max_distance_sum = 1 - similarity.threshold - _ROUNDING_MARGIN
    clique_stats = materialise(
        distances.filter(col("drift") <= max_distance_sum / 2)
        .groupBy("home")
        .agg(
            F.min("node").alias("root"),
            F.min("drift").alias("least"),
            F.sum("copies").alias("rows"),
        )
    )
    radius = (
        lit(max_distance_sum / 2) if count_links else max_distance_sum - col("least")
    )
    link_count = col("rows") - col("copies") if count_links else lit(None).cast("long")
    cliques = materialise(
        distances.join(clique_stats, "home")
        .filter(col("drift") <= radius)
        .select("node", "root", link_count.alias("links"))
    )
    release(oversized, distances, clique_stats)
    return cliques


def find_oversized_groups(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``home`` that exceeds the block size, with the number of ``parts`` it needs."""
    num_splits = ceil(F.sum("weight") / block_bytes).alias("parts")
    return materialise(members.groupBy("home").agg(num_splits).filter(col("parts") > 1))


def group_split_id() -> Column:
    """Hash each ``node`` to one of its home group's ``parts``."""
    return pmod(xxhash64("node"), "parts")


def _count_shared_ngrams(hot_texts: DataFrame, ngram: int) -> DataFrame:
    """Count each node's distinct n-grams (``size``) and those shared with others (``common``)."""

    def count_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(build_shingle_sets(texts, ngram)[2], minlength=len(texts))
        )

    unshared_counts = (
        hot_texts.mapInArrow(
            partial(_find_ngram_owners, ngram=ngram), "shingle bigint, node bigint"
        )
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("batches"))
        .filter((col("batches") == 1) & (col("node") != _MULTIPLE_NODES))
        .groupBy("node")
        .count()
    )
    return (
        hot_texts.select(
            "node", arrow_udf(count_ngrams, "bigint")("text").alias("size")
        )
        .join(unshared_counts, "node", "left")
        .select(
            "node", "size", (col("size") - coalesce("count", lit(0))).alias("common")
        )
    )


def _find_ngram_owners(
    batches: Iterator[pa.RecordBatch], ngram: int
) -> Iterator[pa.RecordBatch]:
    """Map each distinct n-gram in a batch to the only node containing it, or ``_MULTIPLE_NODES``."""
    for batch in batches:
        hashes, shingle_idx, text_idx = build_shingle_sets(batch["text"], ngram)
        owners = batch["node"].to_numpy()[text_idx[arrays.changes(shingle_idx)]]
        owners[np.bincount(shingle_idx) > 1] = _MULTIPLE_NODES
        yield pa.record_batch({"shingle": hashes.view(np.int64), "node": owners})


def _find_majority_ngrams(split: pa.Table, ngram: int) -> pa.Table:
    """Return the n-grams that occur in more than half of the texts."""
    hashes, shingle_idx, _ = build_shingle_sets(split["text"], ngram)
    centre = hashes[2 * np.bincount(shingle_idx) > len(split)]
    return pa.table({"home": split["home"][:1], "centre": [centre.tobytes()]})


def _compute_centre_distances(
    split: pa.Table, centre_table: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Compute each text's distance from the centre, or infinity if the centre is empty."""
    centre = arrays.unpack_binary(centre_table["centre"])[0].view(np.uint64)
    distances = np.full(len(split), np.inf)
    if len(centre):
        hashes, shingle_idx, text_idx = build_shingle_sets(
            split["text"], similarity.ngram
        )
        shared_counts = np.bincount(text_idx, arrays.is_in(hashes, centre)[shingle_idx])
        extra_counts = np.bincount(text_idx) - shared_counts
        distances = (
            len(centre) - shared_counts + similarity.threshold * extra_counts
        ) / len(centre)
    return split.select(["node", "home", "copies"]).append_column(
        "drift", pa.array(distances)
    )
