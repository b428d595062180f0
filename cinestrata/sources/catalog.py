"""Storage-independent access to the silver layer tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cinestrata import tables
from cinestrata.functions import ColumnOrName
from cinestrata.operators.keys import filter_matched_rows
from cinestrata.operators.reshape import union_all
from cinestrata.tables import Table


class Catalog:
    """Lazily loads the fact table, four dimension tables and two bridge tables.

    Files do not enforce foreign keys, so a bridge row may reference a missing title, star or genre.
    """

    def __init__(self, load_table: Callable[[Table], DataFrame]) -> None:
        self._open = cache(load_table)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def media(self) -> DataFrame:
        return self[tables.MEDIA]

    @property
    def directors(self) -> DataFrame:
        return self[tables.DIRECTORS]

    @property
    def certificates(self) -> DataFrame:
        return self[tables.CERTIFICATES]

    @property
    def genres(self) -> DataFrame:
        return self[tables.GENRES]

    @property
    def stars(self) -> DataFrame:
        return self[tables.STARS]

    @property
    def media_genres(self) -> DataFrame:
        return self[tables.MEDIA_GENRES]

    @property
    def media_stars(self) -> DataFrame:
        return self[tables.MEDIA_STARS]

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Catalog:
        """Return a new catalog with the given tables overridden."""
        return Catalog(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def titles(self, *columns: ColumnOrName) -> DataFrame:
        """Select fact table columns, with ``id`` aliased to the bridge join key ``media_id``."""
        return self.media.select(col("id").alias("media_id"), *columns)

    def links(self, dimension: str, *columns: ColumnOrName) -> DataFrame:
        """Inner join the genre or star bridge table to the given fact table columns."""
        return self[tables.BRIDGES[dimension]].join(self.titles(*columns), "media_id")

    def known_links(self, dimension: str, *columns: ColumnOrName) -> DataFrame:
        """Like ``links``, but also require a matching row in the genre or star dimension."""
        return filter_matched_rows(
            self.links(dimension, *columns),
            f"{dimension}_id",
            self[tables.DIMENSIONS[dimension]],
        )

    def unlinked(self, dimension: str, *columns: ColumnOrName) -> DataFrame:
        """Return the titles that have no rows in the given dimension's bridge table."""
        linked_ids_df = self[tables.BRIDGES[dimension]].select("media_id").distinct()
        return self.titles(*columns).join(linked_ids_df, "media_id", "left_anti")

    def members(self, dimensions: Iterable[str] = tables.DIMENSIONS) -> DataFrame:
        """Union dimension tables into one DataFrame of ``dimension``, ``id`` and ``name``."""
        return union_all(
            self[tables.DIMENSIONS[dimension]].select(
                lit(dimension).alias("dimension"), "id", col(dimension).alias("name")
            )
            for dimension in dimensions
        )
