"""Versioned Parquet tables with atomic writes, so jobs can update them safely and resume after a failure.

Plain Parquet has no ``UPDATE``, and overwriting a folder while reading it destroys the data. Each write
therefore goes to a new folder and is committed only once Spark adds the ``_SUCCESS`` marker::

    mart/transactions/_definition-0001.json
    mart/transactions/00000001.append.load-1.4be0c1d2/
    mart/transactions/00000002.replace.loan-fix.77aa01f3/

As a result, failed writes are invisible, labeled writes are idempotent, and earlier versions stay
readable. This module never deletes data; :meth:`Table.superseded_paths` lists what is safe to clean up.
Each table supports only one writer at a time.

Transaction tables are partitioned by month within each folder, so a job that touches a few months
reads only those files. Small appends are compacted as they accumulate, rewriting each row about once.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import month, year
from pyspark.sql.types import DataType, StructType

from hearthbook.functions.columns import quoted
from hearthbook.operators.frames import (
    add_default_columns,
    require_columns,
    select_columns,
)
from hearthbook.schemas import HOUSEHOLD_KEY, layout
from hearthbook.scratch import new_scratch_path
from hearthbook.storage import Location

# A DataFrame to write, or a factory that is called only if the write has not already been committed.
DataFrameSource = DataFrame | Callable[[], DataFrame]

FOLDERS_PER_MERGE = 32

_DEFINITIONS = "_definition-*.json"
_LABEL = re.compile(r"[\w-]+")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table's ``namespace.name``, initial schema, and whether it is partitioned by month and sorted by household."""

    name: str
    schema: StructType
    by_month: bool = False


@dataclass(frozen=True)
class WriteRecord:
    """Metadata for a committed write."""

    version: int
    mode: str
    label: str
    path: str


class WriteSeries:
    """A folder of versioned writes in any Spark file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._writes: list[WriteRecord] = []

    def writes(self) -> list[WriteRecord]:
        """Return committed writes, oldest first. The listing is cached; later calls only check for newer versions."""
        while new_writes := self._finished(
            f"{self._writes[-1].version + 1:08d}" if self._writes else "*"
        ):
            self._writes += new_writes
        return list(self._writes)

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [write.label for write in self.writes() if write.label]

    def labels_missing_from(self, downstream: "WriteSeries") -> list[str]:
        """Return the labels that ``downstream`` has not yet processed, oldest first."""
        processed_labels = set(downstream.labels())
        return [label for label in self.labels() if label not in processed_labels]

    def path_of(self, label: str) -> str:
        """Return the output path of the write with the given label."""
        return {write.label: write.path for write in self.writes()}[label]

    def next_label(self, prefix: str) -> str:
        """Return the next uncommitted label in the ``prefix-n`` sequence."""
        return f"{prefix}-{1 + sum(label.rpartition('-')[0] == prefix for label in self.labels())}"

    def add(
        self, write_fn: Callable[[str], None], label: str = "", mode: str = "append"
    ) -> WriteRecord:
        """Call ``write_fn`` to write a new version, unless a write with this label is already committed."""
        if label and not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -, not {label!r}"
            )
        writes = self.writes()
        for write in writes:
            if label and write.label == label:
                _log.info("skipping %s, which an earlier run wrote", write.path)
                return write
        version = writes[-1].version + 1 if writes else 1
        name = f"{version:08d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.location.uri}/{name}")
        if not self.location.find(f"{name}/_SUCCESS"):
            raise RuntimeError(
                "the output committer must be configured to write _SUCCESS markers"
            )
        _log.info("wrote %s/%s", self.location.uri, name)
        return self._describe(name)

    def _finished(self, version_pattern: str) -> list[WriteRecord]:
        markers = self.location.find(f"{version_pattern}.*.*.*/_SUCCESS")
        return [self._describe(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def _describe(self, name: str) -> WriteRecord:
        version, mode, label, _ = name.split(".")
        return WriteRecord(int(version), mode, label, f"{self.location.uri}/{name}")


class Table(WriteSeries):
    """A versioned Parquet table with a declared schema. Use :meth:`Warehouse.table` to get an instance."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        opening: str | None,
        view: str | None,
    ):
        super().__init__(spark, path)
        self._view = view
        self._columns_in: dict[str, list[str]] = {}
        self._greatest: dict[str, tuple[list[str], int]] = {}
        if definition_files := self.location.find(_DEFINITIONS):
            definition = json.loads(self.location.read_text(definition_files[-1]))
            self.schema = StructType.fromJson(definition["schema"])
            self.opening = definition["opening"]
            self.by_month = definition.get("by_month", spec.by_month)
        else:
            self.schema = spec.schema
            self.opening = opening
            self.by_month = spec.by_month
            self.read()  # Fail on an invalid ``opening`` path before persisting it in the table definition.
            self._define(spec.schema)
        self._publish()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labeled ``before``.

        Later writes are never visible in the returned DataFrame.
        """
        return self._scan(self.live_paths(before))

    def written(self, label: str) -> DataFrame:
        """Read the rows from the write with the given label."""
        return self._scan([self.path_of(label)])

    def last_id(self, column: str = "row_id") -> int:
        """Return the high-water mark for assigning new IDs. Folders are immutable, so only new ones are scanned."""
        paths = self.live_paths()
        scanned_paths, cached_max = self._greatest.get(column, ([], 0))
        new_max = (
            self._scan([path for path in paths if path not in scanned_paths])
            .agg({column: "max"})
            .first()[0]
        )
        self._greatest[column] = paths, max(cached_max, new_max or 0)
        return self._greatest[column][1]

    def append(self, source: DataFrameSource, label: str = "") -> DataFrame:
        """Append rows by column name, filling missing columns with null, and return the written rows."""
        self._merge_if_due()
        return self._write(source, label, "append")

    def replace(self, source: DataFrameSource, label: str = "") -> DataFrame:
        """Overwrite the table with ``source``, which must have every column, and return the written rows."""
        return self._write(source, label, "replace")

    def update(
        self, transform: Callable[[DataFrame], DataFrame], label: str = ""
    ) -> DataFrame:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        return self.replace(lambda: transform(self.read()), label)

    def compact(self) -> None:
        """Compact the table into one folder, which is faster to read than many small appends."""
        self.replace(self._gathered(self.read()))

    def add_columns(self, **columns: DataType) -> None:
        """Add any columns not already in the schema. New columns are null for existing rows."""
        if new_columns := {
            name: data_type
            for name, data_type in columns.items()
            if name not in self.schema.names
        }:
            self._define(layout(self.schema, **new_columns))

    def live_paths(self, before: str | None = None) -> list[str]:
        """Return the folders in the table snapshot. All others are earlier versions or failed writes."""
        live_writes = self._live_writes(before)
        include_initial_data = self.opening and not (
            live_writes and live_writes[0].mode == "replace"
        )
        return [self.opening] * bool(include_initial_data) + [
            write.path for write in live_writes
        ]

    def superseded_paths(self, keep: int = 1) -> list[str]:
        """Return the folders of ``replace`` writes, excluding the latest and the ``keep`` before it.

        Their data files can be deleted. Their ``_SUCCESS`` markers must be retained to record the committed labels.
        """
        return [write.path for write in self.writes() if write.mode == "replace"][
            : -1 - keep
        ]

    def _live_writes(self, before: str | None = None) -> list[WriteRecord]:
        live_writes: list[WriteRecord] = []
        for write in self.writes():
            if write.label == before:
                break
            if write.mode == "merge":
                live_writes = [
                    previous for previous in live_writes if previous.mode != "append"
                ]
            live_writes = [write] if write.mode == "replace" else [*live_writes, write]
        return live_writes

    def _merge_if_due(self) -> None:
        live_writes = self._live_writes()
        append_paths = [write.path for write in live_writes if write.mode == "append"]
        if len(append_paths) <= FOLDERS_PER_MERGE:
            return
        if len(live_writes) - len(append_paths) >= FOLDERS_PER_MERGE:
            self.compact()
        else:
            self._write(self._scan(append_paths), "", "merge")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by month if the table is partitioned. AQE splits skewed months across tasks."""
        if not self.by_month:
            return df
        return (
            df.withColumn("month", _month_key())
            .hint("rebalance", "month")
            .drop("month")
        )

    def _define(self, schema: StructType) -> None:
        version = len(self.location.find(_DEFINITIONS)) + 1
        definition = {
            "schema": schema.jsonValue(),
            "opening": self.opening,
            "by_month": self.by_month,
        }
        self.location.write_text(
            f"_definition-{version:04d}.json", json.dumps(definition)
        )
        self.schema = schema

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return add_default_columns(self.spark.range(0).filter("false"), self.schema)
        if paths[0] == self.opening and paths[1:]:
            # The initial data may be partitioned, and a single scan cannot mix partition layouts.
            return self._scan(paths[:1]).union(self._scan(paths[1:]))
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup=paths[0] != self.opening
        )
        return select_columns(reader.parquet(*paths), self.schema.names)

    def _write(self, source: DataFrameSource, label: str, mode: str) -> DataFrame:
        def write_parquet(path: str) -> None:
            df = source if isinstance(source, DataFrame) else source()
            if mode == "replace":
                require_columns(df, self.schema.names)
            df = add_default_columns(df, self.schema)
            if not self.by_month:
                df.write.parquet(path)
                return
            # Skip the rebalance on replace: most rows come from this table and are already clustered by month.
            output_df = (df if mode == "replace" else self._gathered(df)).withColumn(
                "month", _month_key()
            )
            output_df.sortWithinPartitions("month", *HOUSEHOLD_KEY).write.partitionBy(
                "month"
            ).parquet(path)

        write = self.add(write_parquet, label, mode)
        self._publish()
        return self._scan([write.path])

    def _publish(self) -> None:
        """Refresh the table's catalog view, if it has one, to point at the current snapshot."""
        if not self._view:
            return

        def build_select(stored_columns: list[str]) -> str:
            expressions = (
                quoted(field.name) if field.name in stored_columns else "NULL"
                for field in self.schema
            )
            return "SELECT " + ", ".join(
                f"CAST({expression} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for expression, field in zip(expressions, self.schema, strict=True)
            )

        columns_by_path = {
            path: self._stored_columns(path) for path in self.live_paths()
        }
        selects = [
            f"{build_select(cols)} FROM parquet.{quoted(path)}"
            for path, cols in columns_by_path.items()
            if cols
        ]
        query = " UNION ALL ".join(selects) or f"{build_select([])} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")

    def _stored_columns(self, path: str) -> list[str]:
        """Return a folder's column names, cached per path. An empty partitioned write produces no data files."""
        if path not in self._columns_in:
            is_empty = path != self.opening and not Location(self.spark, path).find(
                "[^_.]*"
            )
            self._columns_in[path] = (
                [] if is_empty else self.spark.read.parquet(path).columns
            )
        return self._columns_in[path]


def _month_key() -> Column:
    return year("transaction_date") * 100 + month("transaction_date")


class Warehouse:
    """A collection of tables stored as ``<root>/<namespace>/<table>``.

    If ``catalog_prefix`` is set, a table such as ``mart.transactions`` can also be queried in SQL as the view
    ``<prefix>_mart.transactions``.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root).uri
        self.catalog_prefix = catalog_prefix
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        prefix = f"run_{uuid.uuid4().hex[:12]}" if in_catalog else None
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix)

    def path(self, name: str) -> str:
        """Return the path for a qualified name such as ``mart.transactions``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, spec: TableSpec, opening: str | None = None) -> Table:
        """Return the table, creating it and its namespace if they do not exist.

        A new table uses the Parquet data at ``opening`` as its initial data. That data is read in
        place and never modified, so appending to a large ledger does not require copying it first.
        """
        opening = opening and Location(self.spark, opening).uri
        if spec.name not in self._tables:
            view = f"{self.catalog_prefix}_{spec.name}" if self.catalog_prefix else None
            if view:
                namespace_path = self.path(spec.name.partition(".")[0]).replace(
                    "'", r"\'"
                )
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {view.partition('.')[0]} LOCATION '{namespace_path}'"
                )
            self._tables[spec.name] = Table(
                self.spark, self.path(spec.name), spec, opening, view
            )
        table = self._tables[spec.name]
        if opening and opening != table.opening:
            raise ValueError(
                f"{spec.name} exists already and did not start from {opening}"
            )
        return table

    def read(self, name: str) -> DataFrame:
        """Read an existing table, report or snapshot by its qualified name."""
        return self.existing(name).read()

    def existing(self, name: str) -> Table:
        """Look up a table by its qualified name, raising ``KeyError`` if it does not exist."""
        if not Location(self.spark, self.path(name)).find(_DEFINITIONS):
            raise KeyError(f"{self.root} has no table {name}")
        return self.table(TableSpec(name, StructType()))

    def files(self, name: str) -> WriteSeries:
        """Return the write series for a file export, such as CSV."""
        return WriteSeries(self.spark, self.path(f"exports.{name}"))

    def report(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Create or overwrite the table ``reports.<name>`` with ``df``."""
        return self._keep(f"reports.{name}", df, label)

    def snapshot(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Create or overwrite the table ``snapshots.<name>`` with ``df`` and register it as the temp view ``name``."""
        snapshot_df = self._keep(f"snapshots.{name}", df, label)
        snapshot_df.createOrReplaceTempView(name)
        return snapshot_df

    def _keep(self, name: str, df: DataFrame, label: str) -> DataFrame:
        table = self.table(TableSpec(name, df.schema))
        table.add_columns(**{field.name: field.dataType for field in df.schema})
        return table.replace(df, label)
