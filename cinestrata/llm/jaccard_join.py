"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash banding.

Exact duplicates are collapsed first. Texts that agree in all rows of a band share a bucket, and
every candidate pair in a bucket is verified on its full n-gram sets; bucket size is not capped.

Candidate pairs are never materialised as rows. Texts that share buckets are grouped into blocks of
bounded size, and a task compares two blocks with one matrix product. For each text it returns the
link count and one edge that preserves connectivity. A text is therefore shuffled once per block it
is compared with, however many bands agree, and a huge near-duplicate group spans many tasks.

Hot buckets also avoid pairwise comparison; see ``crowds``. Their cliques (``cores``), whose texts
are provably linked, and their ``aloof`` texts, which provably do not match each other, get separate
blocks. Comparisons within a clique or between ``aloof`` texts are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from cinestrata.llm import arrays, crowds, shingles
from cinestrata.llm.corpus import (
    DOCUMENT_KEY,
    annotate,
    document_key,
    select_keyed_text,
    spare_name,
)
from cinestrata.llm.crowds import LINK_SCHEMA, find_oversized_groups, group_split_id
from cinestrata.llm.shingles import DIGEST_COLUMNS, SKETCH_SCHEMA, SimilarityConfig
from cinestrata.operators.graph.components import connected_components
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.runtime.scratch import replace_checkpoint, materialise, release

BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 1024

_NO_CORE = -1
_ALOOF = -2


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows meeting the similarity threshold.

    A class is a connected component of the similarity graph, and its id is its smallest ``doc_id``,
    or null if it has none. A text shorter than an n-gram matches only texts with the same words.
    Null, empty and blank texts match each other, as do duplicate rows.
    """
    return annotate(
        docs,
        _compute_classes(docs, similarity, block_bytes, count_links=True),
        lambda result: {
            "class_id": result["head"]["doc_id"],
            "n_links": result["n_links"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each class of ``similarity_classes``."""
    key_col = spare_name(docs, "key")
    head_key = struct(*(col("head")[name].alias(name) for name in DOCUMENT_KEY))
    heads = _compute_classes(docs, similarity, block_bytes, count_links=False).filter(
        struct(*DOCUMENT_KEY) == head_key
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(heads.select(head_key.alias(key_col)), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _compute_classes(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int, count_links: bool
) -> DataFrame:
    """Return each document's class representative (``head``) and, optionally, its ``n_links``.

    ``head`` is a struct of the representative's document key and ``doc_id``.
    """
    num_bands, rows_per_band = similarity.banding()

    def compute_sketches(texts: pa.Array) -> pa.Array:
        return shingles.sketch(texts, similarity.ngram, num_bands, rows_per_band)

    source = select_keyed_text(docs, doc_id=col("doc_id"))
    weight = greatest(octet_length("text"), lit(block_bytes // BLOCK_TEXTS))
    sketches = materialise(
        source.withColumn("sketch", arrow_udf(compute_sketches, SKETCH_SCHEMA)("text"))
        .withColumn("weight", weight)
        .select(*DOCUMENT_KEY, "doc_id", "weight", "sketch.*")
    )
    unique_texts = materialise(
        sketches.groupBy(*DIGEST_COLUMNS)
        .agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("head"),
            count("*").alias("copies"),
            F.max("weight").alias("weight"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    homes = _assign_home_groups(unique_texts, block_bytes)
    grouped_nodes = unique_texts.select(
        "head.id", "head.variant", "node", "copies", "bands"
    ).join(homes, "node")
    candidates = materialise(
        source.join(grouped_nodes, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
        .select("node", "crowded", "copies", "bands", "text")
    )
    hot_texts = candidates.filter("crowded").select("node", "copies", "text")
    if hot_texts.isEmpty():
        pruned = homes.withColumn("aloof", lit(False))
        cliques = create_small_dataframe(docs.sparkSession, [], LINK_SCHEMA)
    else:
        pruned = crowds.prune_hot_buckets(homes, hot_texts, similarity)
        cliques = crowds.find_cliques(
            pruned, hot_texts, similarity, block_bytes, count_links
        )
    block_assignments = _seats(pruned, cliques, block_bytes)
    links = materialise(
        candidates.drop("crowded")
        .join(block_assignments, "node")
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .groupBy("left", "right")
        .applyInArrow(
            lambda block_pair: _verify(block_pair, similarity, num_bands), LINK_SCHEMA
        )
        .unionByName(cliques)
    )
    linked_nodes = _resolve_linked_classes(links, unique_texts)
    text_classes = unique_texts.join(linked_nodes, "node", "left").select(
        *DIGEST_COLUMNS,
        coalesce("class_head", "head").alias("head"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    doc_digests = sketches.select(*DOCUMENT_KEY, *DIGEST_COLUMNS).distinct()
    output_cols = ["head", "n_links"] if count_links else ["head"]
    classes = materialise(
        doc_digests.join(text_classes, DIGEST_COLUMNS).select(
            *DOCUMENT_KEY, *output_cols
        )
    )
    release(
        sketches,
        unique_texts,
        homes,
        candidates,
        pruned,
        cliques,
        block_assignments,
        links,
        linked_nodes,
    )
    return classes


def _assign_home_groups(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return each ``node`` that shares ``buckets`` with others, with its ``weight`` and ``home``.

    A text's home group is the minimum node hash across its buckets. Nearly all members of a
    near-duplicate group or large bucket get the same value, so a bucket spans few home groups. A
    bucket whose weight exceeds the block size is hot, and its texts are flagged ``crowded``.
    """
    entries = texts.select("node", "weight", explode("bands").alias("bucket"))
    shared_buckets = materialise(
        entries.groupBy("bucket")
        .agg(
            F.min(F.hash("node")).alias("lowest"),
            (F.sum("weight") > block_bytes).alias("crowded"),
            count("*").alias("size"),
        )
        .filter(col("size") > 1)
        .drop("size")
    )
    return replace_checkpoint(
        shared_buckets,
        entries.join(shared_buckets, "bucket")
        .groupBy("node", "weight")
        .agg(
            F.min("lowest").alias("home"),
            bool_or("crowded").alias("crowded"),
            collect_list("bucket").alias("buckets"),
        ),
    )


def _seats(homes: DataFrame, cores: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each ``node`` to a ``block``, with one row per ``other`` block to compare against.

    Each clique gets its own blocks, and oversized cliques and home groups are split across several.
    Comparisons are listed per bucket and clique, so two blocks of the same clique are never paired.
    The ``aloof`` texts are assigned as if they formed one more clique.
    """
    fallback_clique_id = when(col("aloof"), _ALOOF).otherwise(_NO_CORE)
    members = (
        homes.join(cores.select("node", col("root").alias("core")), "node", "left")
        .withColumn("core", coalesce("core", fallback_clique_id))
        .withColumn("home", xxhash64("home", "core"))
    )
    oversized = find_oversized_groups(members, block_bytes)
    node_blocks = members.join(oversized, "home", "left").select(
        "node",
        "core",
        xxhash64("home", group_split_id()).alias("block"),
        explode("buckets").alias("bucket"),
    )
    bucket_blocks = materialise(
        node_blocks.select("bucket", "core", "block").distinct()
    )
    comparisons = (
        bucket_blocks.select("bucket", "core")
        .distinct()
        .join(bucket_blocks.toDF("bucket", "other_core", "other"), "bucket")
        .filter((col("core") == _NO_CORE) | (col("core") != col("other_core")))
    )
    block_assignments = materialise(
        node_blocks.join(comparisons, ["bucket", "core"])
        .select("node", "block", "other")
        .distinct()
    )
    release(oversized, bucket_blocks)
    return block_assignments


def _resolve_linked_classes(links: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``links`` and its ``class_head``.

    Components are already resolved within each block pair and clique, so only roots that share a
    node still need merging.
    """
    nodes = materialise(
        links.groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
        .join(texts.select("node", "head"), "node")
    )
    root_edges = links.join(nodes.select("node", col("root").alias("a")), "node")
    labels = connected_components(
        root_edges.select("a", col("root").alias("b")).distinct()
    )
    labelled = nodes.join(labels.toDF("root", "label"), "root", "left").withColumn(
        "label", coalesce("label", "root")
    )
    heads = materialise(
        labelled.groupBy("label").agg(F.min("head").alias("class_head"))
    )
    linked_nodes = materialise(
        labelled.join(heads, "label").select("node", "links", "class_head")
    )
    release(nodes, labels, heads)
    return linked_nodes


def _verify(
    block_pair: pa.Table, similarity: SimilarityConfig, num_bands: int
) -> pa.Table:
    """Check the exact Jaccard similarity of candidate pairs across two blocks or within one."""
    node, block, copies = (
        block_pair[name].to_numpy() for name in ("node", "block", "copies")
    )
    left, right = (
        np.flatnonzero(block == block_pair[side][0].as_py())
        for side in ("left", "right")
    )
    buckets = arrays.lists_to_matrix(block_pair["bands"], num_bands)
    is_candidate = (buckets[left, None] == buckets[right]).any(axis=2)
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)

    sizes, overlaps = shingles.count_overlaps(
        block_pair["text"], similarity.ngram, left, right
    )
    jaccard = overlaps / (sizes[left, None] + sizes[right] - overlaps)
    src, dst = np.nonzero(is_candidate & (jaccard >= similarity.threshold))
    src, dst = np.concatenate([left[src], right[dst]]), np.concatenate(
        [right[dst], left[src]]
    )

    links = np.bincount(src, copies[dst], len(node)).astype(np.int64)
    root = node.copy()
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
    return pa.table(
        {"node": node[links > 0], "root": root[links > 0], "links": links[links > 0]}
    )
