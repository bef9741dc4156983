"""A merge-on-read table that supports upserts by key without rewriting unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from skyledger.operators.dedupe import first_per_key
from skyledger.operators.pruning import build_time_pruning_filter
from skyledger.sources.table import Table


class UpsertTable:
    """A table where each load appends new row versions and reads return the latest version per key.

    Write cost is therefore proportional to the size of the load. Compaction drops superseded versions every
    ``compact_every`` loads, which bounds read amplification.
    """

    def __init__(
        self, table: Table, keys: Sequence[str], compact_every: int = 100
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self.compact_every = compact_every

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the latest row for each key.

        ``predicate`` is applied before deduplication, so once it matches a key it must match all later versions.
        """
        versions_df = self.table.read()
        return self._current(
            versions_df if predicate is None else versions_df.filter(predicate)
        )

    def read_matching(self, df: DataFrame, time_column: str | None = None) -> DataFrame:
        """Return the latest row for each key in ``df``. ``time_column`` is a key column used for file pruning."""
        versions_df = self.table.read()
        if time_column:
            versions_df = versions_df.filter(build_time_pruning_filter(df, time_column))
        return self._current(
            versions_df.join(df.select(*self.keys).distinct(), self.keys, "left_semi")
        )

    def put(self, df: DataFrame, load: str) -> int:
        """Upsert ``df``, which must have one row per key. Repeating a ``load`` is a no-op."""
        row_count = self.table.append(df, load)
        if row_count and self.table.loads()[load] % self.compact_every == 0:
            self.compact()
        return row_count

    def merge(
        self,
        updates_df: DataFrame,
        agg_exprs: Sequence[Column],
        load: str,
        time_column: str | None = None,
    ) -> int:
        """Merge ``updates_df`` into the existing rows using ``agg_exprs``, one aggregate per non-key column."""
        if self.table.loads():
            updates_df = updates_df.unionByName(
                self.read_matching(updates_df, time_column), allowMissingColumns=True
            )
        return self.put(updates_df.groupBy(*self.keys).agg(*agg_exprs), load)

    def compact(self) -> int:
        """Rewrite the table with one row per key and return the row count."""
        return self.table.rewrite(self._current, self.table.spec.ranged_by)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(versions_df, self.keys, [desc("load_no")]).select(
            *self.table.spec.columns
        )
