"""String splitting, tokenization and normalization."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

from cinestrata.functions import ColumnOrName


def split_list(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, preserving whitespace and empty items. Null yields ``[]``."""
    return coalesce(split(text, re.escape(separator)), array())


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of Unicode letters. Null yields ``[]``."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+"), 0)
    return coalesce(transform(tokens, lambda token: lower(token)), array())


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, and collapse and trim spaces."""
    # Spark has no built-in Unicode normalization, so this step uses a pandas UDF.
    nfc_udf = pandas_udf(
        lambda names: names.map(
            lambda text: unicodedata.normalize("NFC", text), "ignore"
        ),
        "string",
    )
    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters
    # and evaluate it twice.
    normalized = nfc_udf.asNondeterministic()(name)
    return trim(regexp_replace(lower(normalized), " +", " "))
