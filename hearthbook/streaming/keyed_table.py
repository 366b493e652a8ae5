"""A merge-on-read table with one current row per key, designed for cheap upserts after every micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from hearthbook.operators.joins import semi_join
from hearthbook.operators.sampling import top_per_group
from hearthbook.schemas import BIGINT, layout
from hearthbook.sources.warehouse import TableSpec, Warehouse

# Keep well below the directory count that triggers the underlying table's compaction, which retains stale revisions.
MAX_REVISIONS = 16


class KeyedTable:
    """A table where upserts append only the changed rows and reads return the latest revision per key.

    The table is compacted after ``max_revisions`` upserts to bound read cost.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        keys: Sequence[str],
        max_revisions: int = MAX_REVISIONS,
    ):
        self.table = warehouse.table(
            TableSpec(spec.name, layout(spec.schema, revision=BIGINT))
        )
        self.keys = list(keys)
        self.max_revisions = max_revisions

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.table.read())

    def touched_by(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows that match ``df`` on the full key, or on the subset of key columns in ``on``."""
        return self._latest(
            semi_join(self.table.read(), df, on or self.keys, null_safe=True)
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or update the rows in ``df``, which must contain at most one row per key.

        Rows derived from this table need a ``label`` to make the write idempotent. Rows from Spark's state
        store do not: a replayed batch produces the same rows, and must execute for its state to be committed.
        """
        self.table.append(
            df.withColumn("revision", lit(len(self.table.writes()))), label
        )
        if len(self.table.live_paths()) > self.max_revisions:
            self.table.replace(self.read().withColumn("revision", lit(0)))

    def _latest(self, revisions: DataFrame) -> DataFrame:
        if len(self.table.writes()) > 1:
            revisions = top_per_group(
                revisions, self.keys, [desc("revision")], 1, "_age"
            ).drop("_age")
        return revisions.drop("revision")
