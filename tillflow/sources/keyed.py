"""A Parquet table with one row per key and incremental upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import DateType, StructType, TimestampType

from tillflow.sources.versioned import (
    Part,
    Version,
    VersionedTable,
    compact_small_parts,
    parquet_writer,
)


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, and reads take the latest per key.

    The cost of a load scales with its own size rather than the table's. Filters on key columns are
    pushed down to the Parquet scan, so the first key should be the one that readers filter on. If
    it is a date or timestamp, files are range-partitioned, so merging a late-arriving row reads
    only the files near it in time.

    Load IDs are committed atomically with their rows, which makes replaying a load idempotent.
    `loads_kept` limits how many load IDs are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        loads_kept: int | None = None,
    ) -> None:
        self.keys = list(keys)
        self._table = VersionedTable(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, _change bigint, _live boolean")
        self.columns = self._schema.names[:-2]
        self._loads_kept = loads_kept

    def has_load(self, load: str) -> bool:
        return load in self._table.latest().loads

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(lambda changes: changes)

    def matching(
        self, df: DataFrame, keys: Sequence[str], within: Column | None = None
    ) -> DataFrame:
        """Return the stored rows that match `df` on `keys`, using a null-safe semi join.

        `within` is a predicate on key columns that prunes the scan.
        """
        lookup = df.select(*keys).distinct()

        def filter_by_keys(changes: DataFrame) -> DataFrame:
            pruned = changes if within is None else changes.where(within)
            return pruned.join(
                lookup, [pruned[k].eqNullSafe(lookup[k]) for k in keys], "left_semi"
            )

        return self._current(filter_by_keys)

    def upsert(
        self, df: DataFrame, load: str, retired: DataFrame | None = None
    ) -> None:
        """Upsert `df`, which must have unique keys, and delete keys found only in `retired`."""
        current = self._table.latest()
        if load in current.loads:
            return
        changes = df.withColumn("_live", lit(True))
        if retired is not None:
            tombstones = retired.select(*self.keys, lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_change", lit(current.number + 1))
        part = self._write(changes)
        parts = self._fold((*current.parts, part)) if part.rows else current.parts
        loads = (*current.loads, load)[-(self._loads_kept or 0) :]
        self._table.commit(Version(current.number + 1, parts, self._schema, loads))

    def accumulate(
        self,
        increments: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        load: str,
        within: Column,
    ) -> None:
        """Merge `increments` into the stored rows by key, using an aggregate function per column.

        All rows in `increments` must satisfy the `within` predicate.
        """
        existing = self.matching(increments, self.keys, within)
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        self.upsert(
            existing.unionByName(increments).groupBy(*self.keys).agg(*agg_exprs), load
        )

    def _write(self, changes: DataFrame) -> Part:
        typed = changes.select(*(col(c.name).cast(c.dataType) for c in self._schema))
        if isinstance(self._schema[self.keys[0]].dataType, DateType | TimestampType):
            typed = typed.repartitionByRange(*self.keys)
        return self._table.write_part(
            typed.sortWithinPartitions(self.keys[0]), parquet_writer()
        )

    def _changes(self, parts: tuple[Part, ...]) -> DataFrame:
        return self._table.read(Version(parts=parts, schema=self._schema))

    def _current(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the current rows for non-deleted keys. `key_filter` runs before any shuffle."""
        parts = self._table.latest().parts
        changes = key_filter(self._changes(parts))
        latest = self._newest(changes) if len(parts) > 1 else changes
        return latest.where("_live").select(*self.columns)

    def _newest(self, changes: DataFrame) -> DataFrame:
        values = struct(*(name for name in self._schema.names if name not in self.keys))
        # Within one commit, an upsert takes precedence over a tombstone for the same key.
        precedence = 2 * col("_change") + col("_live").cast("int")
        latest = changes.groupBy(*self.keys).agg(
            max_by(values, precedence).alias("_newest")
        )
        return latest.select(*self.keys, "_newest.*")

    def _fold(self, parts: tuple[Part, ...]) -> tuple[Part, ...]:
        def merge_parts(recent_parts: tuple[Part, ...]) -> Part:
            # Tombstones can be dropped only when no older part could still contain their keys.
            latest = self._newest(self._changes(recent_parts))
            return self._write(
                latest.where("_live") if recent_parts == parts else latest
            )

        return compact_small_parts(parts, merge_parts)
