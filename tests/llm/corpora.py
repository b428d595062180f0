"""Small synthetic test corpora, including deliberate edge cases and corrupted texts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession

from cinestrata.runtime.actions import create_small_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()
_COMMON_WORDS = "the of and a to in is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    " leading and trailing\x0b",
    "no break or\x1cother\x85space",
    "ÀÉÎ İstanbul ΣΑΣ straße 日本語 😀 é",
    "nul\x00byte #*$%&|<>",
    "x" * 5000,
    "again " * 300,
]


def generate_words(random: Random, length: int) -> list[str]:
    """Generate random words; about a third are stop words and the rest rarely repeat."""
    return [
        (
            random.choice(_COMMON_WORDS)
            if random.random() < 1 / 3
            else "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        )
        for _ in range(length)
    ]


def paragraph(random: Random, length: int) -> str:
    return " ".join(generate_words(random, length))


def junk(random: Random, length: int) -> str:
    """Generate low-quality text with one of three types of noise."""
    words = generate_words(random, length)
    noise_type = random.randrange(3)
    if noise_type == 0:
        return " ".join(word + random.choice(["###", "$$$"]) for word in words)
    if noise_type == 1:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " | ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Mapping | Iterable[tuple]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def column(df: DataFrame, column_name: str) -> dict:
    return dict(df.select("doc_id", column_name).collect())
