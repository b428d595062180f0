"""Order-independent hashing of sets without collecting their elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, lit, xxhash64

from cinestrata.functions import ColumnOrName


def set_digest(element: ColumnOrName) -> Column:
    """Aggregate a group of distinct elements into an order-independent 128-bit hex digest."""
    hashes = (F.hex(bit_xor(xxhash64(lit(salt), element))) for salt in ("high", "low"))
    return concat_ws(":", *hashes)
