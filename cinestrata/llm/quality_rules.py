"""Quality rules in native Spark SQL: basic text statistics and a hashed n-gram likelihood ratio.

The ratio follows Xie et al., "Data selection for language models via importance resampling"
(NeurIPS 2023). Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial is
fitted to the trusted documents and one to all documents, and a document's ``log_ratio`` is the mean
log ratio of its n-grams. A threshold replaces resampling and the weights are integers, so results
are deterministic and independent of summation order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cinestrata.llm.corpus import (
    WORD_PATTERN,
    with_derived_columns,
    flag_trusted,
    once,
    text,
    apply_session_defaults,
    words,
)

BUCKET_BITS = 16
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Reject a document if its average n-gram is over 10% less likely in trusted than in raw text.
MIN_LOG_RATIO = math.log(0.9)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_UNITS_PER_NAT = 10_000
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_weights(
    docs: DataFrame, trusted: DataFrame, bits: int = BUCKET_BITS
) -> list[int]:
    """Compute the log-likelihood ratio of trusted to all documents for ``2**bits`` hash buckets.

    Every n-gram of every row counts. Trusted counts are smoothed towards the raw distribution, so
    all weights are 0 if no document is trusted. Duplicate and null ids in ``trusted`` are ignored.
    """
    n_buckets = 1 << bits
    ngrams = once(
        _word_hashes(words(text())),
        lambda hashes: concat(hashes, _pair_hashes(hashes, 1)),
    )
    counts = (
        flag_trusted(apply_session_defaults(docs).select("doc_id", "text"), trusted)
        .select("trusted", explode(ngrams).alias("gram"))
        .groupBy(col("gram").bitwiseAND(n_buckets - 1))
        .agg(count_if("trusted"), count("*"))
        .collect()
    )
    target_total, raw_total = (sum(row[column] for row in counts) for column in (1, 2))
    weights = [0] * n_buckets
    for bucket, target_count, raw_count in counts:
        raw_prob = raw_count / raw_total
        target_prob = (target_count + n_buckets * raw_prob) / (target_total + n_buckets)
        weights[bucket] = round(_UNITS_PER_NAT * math.log(target_prob / raw_prob))
    return weights


def apply_quality_rules(
    docs: DataFrame, weights: Sequence[int], threshold: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add text counts, ``base_failed``, ``log_ratio`` and ``kept`` to each row without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated 8-gram). ``base_failed`` flags texts with fewer than 20 words or
    over 30% repeated words. ``kept`` is true if those checks pass and ``log_ratio >= threshold``.

    Null or empty text gets all-zero metrics and fails. Each row's result depends only on its text.
    """
    weight_lookup = from_json(
        lit(json.dumps(list(weights), separators=(",", ":"))), "array<bigint>"
    )

    def compute_metrics(
        tokens: Column, hashes: Column, bigram_hashes: Column
    ) -> Column:
        weight_sum = aggregate(
            concat(hashes, bigram_hashes),
            lit(0).cast("long"),
            lambda acc, ngram: acc + weight_lookup[ngram.bitwiseAND(len(weights) - 1)],
        )
        return struct(
            size(tokens).alias("n_words"),
            length(concat_ws("", tokens)).alias("word_chars"),
            regexp_count(text(), lit(_SYMBOL_PATTERN)).alias("n_symbols"),
            _count_duplicate_lines().alias("n_dup_lines"),
            _count_repeated_words(tokens, bigram_hashes).alias("n_repeat_words"),
            (
                weight_sum / _UNITS_PER_NAT / greatest(2 * size(tokens) - 1, lit(1))
            ).alias("log_ratio"),
        )

    def evaluate_rules(metrics: Column) -> dict[str, Column]:
        counts = {name: metrics[name].cast("long") for name in _COUNT_COLUMNS}
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        passed = ~base_failed & (metrics["log_ratio"] >= threshold)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": passed,
            "log_ratio": metrics["log_ratio"],
        }

    def compute_metrics_from_hashes(tokens: Column, hashes: Column) -> Column:
        return once(_pair_hashes(hashes, 1), partial(compute_metrics, tokens, hashes))

    metrics_expr = once(
        words(text()),
        lambda tokens: once(
            _word_hashes(tokens), partial(compute_metrics_from_hashes, tokens)
        ),
    )
    return with_derived_columns(docs, metrics_expr, evaluate_rules)


def _word_hashes(tokens: Column) -> Column:
    return transform(tokens, lambda word: F.hash(word))


def _pair_hashes(hashes: Column, distance: int) -> Column:
    """Hash each element together with the element ``distance`` positions after it."""
    n_pairs = greatest(size(hashes) - distance, lit(0))
    return zip_with(
        F.slice(hashes, 1, n_pairs),
        F.slice(hashes, distance + 1, n_pairs),
        lambda first, second: F.hash(first, second),
    )


def _count_duplicate_lines() -> Column:
    lines = F.filter(split(text(), "\n"), lambda line: line.rlike(WORD_PATTERN))
    return once(lines, _count_duplicates)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(tokens: Column, bigram_hashes: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    The exact comparison runs only if two n-grams have the same hash of their first and last bigram.
    """
    starts = sequence(lit(1), size(tokens) - (REPEAT_WINDOW - 1))
    boundary_hashes = _pair_hashes(bigram_hashes, REPEAT_WINDOW - 2)

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW))
        return struct(ngram_text.alias("run"), start.alias("at"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["run"].isin(
                get(ngrams, index - 1)["run"], get(ngrams, index + 1)["run"]
            )

        return sort_array(F.filter(ngrams, has_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        gaps = transform(
            positions,
            lambda pos, i: least(get(positions, i + 1) - pos, lit(REPEAT_WINDOW)),
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    exact_count = once(
        once(sort_array(transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        when(size(tokens) <= REPEAT_WINDOW, 0)
        .when(once(boundary_hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
