"""Tests for substring, line-level and near-duplicate deduplication."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from cinestrata.llm import jaccard_join, line_dedup, substring_dedup
from cinestrata.llm.corpus import select_keyed_text
from cinestrata.llm.jaccard_join import SimilarityConfig
from cinestrata.llm.shelves import partition_into_blocks
from tests.comparing import assert_rows, rows
from tests.llm import brute
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    paragraph,
    generate_words,
)

BOILERPLATE_LINE = "This made-up notice is forty code points"


@pytest.mark.parametrize(
    "window, alphabet", [(2, "abcdefghijklmnop"), (5, "abc"), (9, "ab")]
)
def test_substring_dedup_matches_brute_force_on_small_alphabets(
    spark, window, alphabet
):
    rng = Random(window)
    texts = {
        doc_id: "".join(
            rng.choice(alphabet) + rng.choice([" ", "\n", "\t "])
            for _ in range(rng.randrange(30))
        )
        for doc_id in rng.sample(range(-100, 100), 60)
    }
    deduped_df = substring_dedup.remove_repeats(
        make_documents_df(spark, texts), window, shelf_bytes=500
    )
    actual = {
        doc_id: brute.words(text) for doc_id, text in column(deduped_df, "text").items()
    }
    assert actual == brute.remove_repeated_spans(texts, window)


def test_substring_dedup_reports_span_offsets_and_preserves_other_texts(spark):
    passage = [f"wörd{i}" for i in range(20)]
    texts = {
        1: f"first {' '.join(passage)}",
        2: f"é\n\n{'  '.join(passage)}\tend",
        3: f"nineteen only {' '.join(passage[1:])}",
        4: None,
        None: " ".join(passage),
    }
    deduped_rows = substring_dedup.remove_repeats(
        make_documents_df(spark, texts)
    ).collect()
    assert {row.doc_id: row.text for row in deduped_rows} == {
        **texts,
        2: "é\n\n\tend",
        None: "",
    }
    spans = {row.doc_id: row.removed_spans for row in deduped_rows if row.n_removed}
    assert spans == {2: [(1, 21, 4, 172)], None: [(0, 20, 0, 149)]}


def test_substring_dedup_matches_brute_force_on_skew_and_edge_cases(spark):
    rng = Random(1)
    passage = paragraph(rng, 60)
    texts_with_passage = [
        f"{paragraph(rng, 9)} {passage} {paragraph(rng, 9)}" for _ in range(300)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts_with_passage,
                paragraph(rng, 40_000) * 2,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    deduped_df = substring_dedup.remove_repeats(
        make_documents_df(spark, texts), shelf_bytes=30_000
    )
    actual = {
        doc_id: brute.words(text) for doc_id, text in column(deduped_df, "text").items()
    }
    assert actual == brute.remove_repeated_spans(texts, 20)


def test_block_partitioning_distributes_identical_texts_and_deduplicates_rows(spark):
    docs = spark.range(3000).selectExpr("greatest(id, 999) AS doc_id", "'same' AS text")
    blocks = partition_into_blocks(select_keyed_text(docs), shelf_bytes=3600)
    assert max(rows(blocks.rows.groupBy("shelf").count(), "count")) < (150,)
    assert_rows(blocks.rows.groupBy("copies").count(), [(1, 2000), (1000, 1)])


def test_line_dedup_requires_min_length_and_document_frequency(spark):
    short_line = "é" * 39
    texts = {
        1: f"{BOILERPLATE_LINE}\nown\n{short_line}\n{BOILERPLATE_LINE}",
        2: f"\t{BOILERPLATE_LINE.upper()} \r\n{short_line}",
        3: f"{short_line}\n\n{BOILERPLATE_LINE}\n",
        4: f"{BOILERPLATE_LINE}\n{short_line}\n{BOILERPLATE_LINE} in four",
        9: f"{BOILERPLATE_LINE}\n{short_line}\n{BOILERPLATE_LINE}",
        **{
            doc_id: f"{BOILERPLATE_LINE} in four\n{BOILERPLATE_LINE} in four"
            for doc_id in (5, 6, 7)
        },
    }
    changed = {
        1: (f"own\n{short_line}", 4, 2),
        2: (short_line, 2, 1),
        3: (f"{short_line}\n\n", 4, 1),
        4: (f"{short_line}\n{BOILERPLATE_LINE} in four", 3, 1),
    }
    unchanged = {
        doc_id: (text, text.count("\n") + 1, 0) for doc_id, text in texts.items()
    }
    assert_rows(
        line_dedup.remove_lines(
            make_documents_df(spark, [*texts.items(), (5, texts[5])])
        ).distinct(),
        ((doc_id, *result) for doc_id, result in (unchanged | changed).items()),
    )


@pytest.mark.parametrize("keeper", [min, max])
def test_line_dedup_handles_duplicates_spanning_arrow_batches(spark, keeper):
    session, rng = spark.newSession(), Random(2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [f"line {n}" for n in range(400)]
    weights = [1 / n for n in range(1, 401)]
    sizes = [*rng.choices(range(12), k=150), 64, 65, 200]
    sampled_texts = ("\n".join(rng.choices(lines, weights, k=size)) for size in sizes)
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *sampled_texts]))
    deduped_df = line_dedup.remove_lines(
        make_documents_df(session, texts), 6, 4, keep_in_latest=keeper is max
    )
    expected = brute.deduplicate_lines(texts, 6, 4, keeper)
    actual = {doc_id: text or "" for doc_id, text in column(deduped_df, "text").items()}
    assert actual == {
        doc_id: "\n".join(retained_lines) for doc_id, retained_lines in expected.items()
    }


def test_keep_bitmaps_omit_words_with_all_bits_set(spark):
    texts = {0: "\n".join(["own"] * 130 + [BOILERPLATE_LINE]), 1: BOILERPLATE_LINE}
    (bitmap,) = line_dedup.build_keep_bitmaps(
        make_documents_df(spark, texts), min_documents=2
    ).collect()
    assert (bitmap.id, bitmap.n_dropped, bitmap.keep) == (0, 1, {2: ~0b100})


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99)])
def test_lsh_banding_maximizes_selectivity_at_target_recall(threshold, recall):
    bands, rows_per_band = SimilarityConfig(
        threshold=threshold, recall=recall
    ).banding()
    assert (
        bands * rows_per_band <= 192
        and 1 - (1 - threshold**rows_per_band) ** bands >= recall
    )
    assert (
        1 - (1 - threshold ** (rows_per_band + 1)) ** (192 // (rows_per_band + 1))
        < recall
    )


def test_similarity_classes_are_connected_components_of_pairs_meeting_threshold(spark):
    words = [f"w{i}" for i in range(400)]
    chain = {
        100 - step: " ".join(words[100 + 8 * step : 204 + 8 * step])
        for step in range(20)
    }
    texts = {
        1: " ".join(words[:9]),
        2: " ".join(words[:8]),
        3: " ".join(words[:7]),
        **chain,
    }
    classes_df = jaccard_join.similarity_classes(
        make_documents_df(spark, texts), block_bytes=1500
    ).drop("text")
    expected_chain_rows = (
        (doc_id, 81, 1 if doc_id in (81, 100) else 2) for doc_id in chain
    )
    assert_rows(classes_df, [(1, 1, 1), (2, 1, 1), (3, 3, 0), *expected_chain_rows])


def test_tiling_large_near_duplicate_group_preserves_all_links(spark):
    rng = Random(3)
    original = generate_words(rng, 150)

    def make_near_duplicate():
        words = list(original)
        for position in rng.sample(range(150), rng.randrange(5)):
            words[position] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    unrelated_texts = (paragraph(rng, 50) for _ in range(50))
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_near_duplicate() for _ in range(300)),
                *unrelated_texts,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    classes_df = jaccard_join.similarity_classes(
        make_documents_df(spark, texts), block_bytes=30_000
    )
    expected = brute.jaccard_classes(texts)
    assert len({n_links for _, n_links in expected.values()}) > 20
    assert_rows(
        classes_df.drop("text"),
        ((doc_id, *result) for doc_id, result in expected.items()),
    )


def generate_near_duplicates(rng, count, length, max_edits):
    original = generate_words(rng, length)
    for i in range(count):
        words = list(original)
        for position in rng.sample(range(length), rng.randint(1, max_edits)):
            words[position] = f"edit{i}"
        yield " ".join(words)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_jaccard_join_with_cores_and_tiles_matches_brute_force(spark, threshold):
    rng = Random(4)
    near_duplicates = [
        *generate_near_duplicates(rng, 200, 200, 8),
        *generate_near_duplicates(rng, 100, 60, 6),
    ]
    texts = dict(enumerate([*near_duplicates, *near_duplicates[::7], *EDGE_CASE_TEXTS]))
    docs = make_documents_df(spark, texts)
    config = SimilarityConfig(threshold=threshold, recall=1 - 1e-9)
    expected = brute.jaccard_classes(texts, threshold=threshold)
    classes_df = jaccard_join.similarity_classes(docs, config, block_bytes=15_000)
    assert_rows(
        classes_df.drop("text"),
        ((doc_id, *result) for doc_id, result in expected.items()),
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs, config, block_bytes=15_000)
    assert sorted(column(deduped_df, "text")) == sorted(
        {class_id for class_id, _ in expected.values()}
    )


@pytest.fixture
def seat_counts(monkeypatch):
    """Record the number of candidate rows sent for comparison in each join a test runs."""
    original_fn, counts = jaccard_join._seats, []

    def record_candidate_count(*args):
        candidates_df = original_fn(*args)
        counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(jaccard_join, "_seats", record_candidate_count)
    return counts


def test_highly_similar_texts_are_counted_without_pairwise_comparison(
    spark, seat_counts
):
    docs = make_documents_df(
        spark, enumerate(generate_near_duplicates(Random(5), 5000, 300, 2))
    )
    classes_df = jaccard_join.similarity_classes(docs, block_bytes=100_000)
    assert_rows(classes_df.groupBy("class_id", "n_links").count(), [(0, 4999, 5000)])
    assert seat_counts[0] <= 2 * 5000


def test_candidates_sharing_only_boilerplate_are_pruned(spark, seat_counts):
    rng = Random(6)
    boilerplate = paragraph(rng, 100)
    texts = [f"{boilerplate} {paragraph(rng, 40)}" for _ in range(4000)]
    docs = make_documents_df(spark, enumerate([*texts, f"{texts[7]} postscript"]))
    classes_df = jaccard_join.similarity_classes(docs, block_bytes=50_000)
    assert_rows(
        classes_df.filter("n_links > 0").drop("text"), [(7, 7, 1), (4000, 7, 1)]
    )
    assert seat_counts[0] <= 4000 // 4


def test_templated_texts_are_compared_only_with_base_template(spark, seat_counts):
    template = " ".join(f"w{i}" for i in range(84))

    def fill_template(variant):
        return " ".join(
            [template, *(f"f{variant}x{i}" for i in range(19 + variant % 3))]
        )

    # With 20 extra words the similarity equals the threshold; with 21 it falls just below.
    docs = make_documents_df(
        spark, enumerate([template, *map(fill_template, range(3000))])
    )
    classes_df = jaccard_join.similarity_classes(
        docs, SimilarityConfig(recall=1 - 1e-9), block_bytes=50_000
    )
    counts_df = classes_df.groupBy(col("class_id") == 0, "n_links").count()
    assert_rows(counts_df, [(True, 2000, 1), (True, 1, 2000), (False, 0, 1000)])
    assert seat_counts[0] <= 3000


def test_pairs_at_threshold_stay_linked_in_large_groups(spark):
    template = " ".join(f"w{i}" for i in range(84))
    texts = {
        n: " ".join([template, *(f"f{n}x{i}" for i in range(8 + n % 6))])
        for n in range(120)
    }
    classes_df = jaccard_join.similarity_classes(
        make_documents_df(spark, texts),
        SimilarityConfig(recall=1 - 1e-9),
        block_bytes=5000,
    )
    expected = brute.jaccard_classes(texts)
    assert_rows(
        classes_df.drop("text"),
        ((doc_id, *result) for doc_id, result in expected.items()),
    )


def test_near_dedup_scales_linearly_on_mixed_similarity_texts(spark, seat_counts):
    rng = Random(7)
    original = [f"w{i}" for i in range(150)]

    def make_edited_text(doc_id):
        edit_positions = rng.sample(range(5, 145, 5), doc_id % 10)
        return " ".join(
            f"e{doc_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    docs = make_documents_df(spark, enumerate(map(make_edited_text, range(4000))))
    deduped_df = jaccard_join.drop_near_duplicates(
        docs, SimilarityConfig(recall=1 - 1e-9), block_bytes=30_000
    )
    assert sorted(column(deduped_df, "text")) == [
        0,
        *(n for n in range(4000) if n % 10 > 3),
    ]
    assert seat_counts[0] <= 2 * 4000


def test_exact_duplicates_are_counted_without_pairwise_comparison(spark):
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(BOILERPLATE_LINE).alias("text")
    )
    classes_df = jaccard_join.similarity_classes(docs)
    assert_rows(
        classes_df.groupBy("class_id", "n_links").count(), [(0, 19_999, 20_000)]
    )
