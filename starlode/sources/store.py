"""Parquet tables with upsert support, for incremental and streaming jobs.

A commit writes only the changed rows, then publishes a small manifest that lists each table's
folders. Commits are therefore atomic across all tables in a store, and a failure at any point
leaves the last committed version readable.

    <store>/data/<table>-<id>/    Parquet data for one commit
    <store>/commits/<n>.json      manifest for version n

A table's first folder, its *base*, holds most of its data. A large base is copied once per indexed
column and hash-partitioned on that column, so that lookups can use partition pruning.
"""

import dataclasses
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starlode.operators.ranking import top_per_key
from starlode.operators.skew import skew_join
from starlode.scratch import materialize
from starlode.session import run_concurrently
from starlode.sources.filesystem import HadoopPath

# A table's newest folders are compacted when its folder count exceeds this limit.
MAX_FOLDERS = 24

PARTITION_BYTES_SETTING = "spark.starlode.partitionBytes"
DEFAULT_PARTITION_BYTES = 64 << 20
_MAX_PARTITIONS = 1 << 16
_PARTITION_COLUMN = "hash_partition"


@dataclasses.dataclass(frozen=True)
class Change:
    """A pending write to one table. Create one with the factory functions below."""

    rows: DataFrame
    keys: Sequence[str] = ()
    deleted_keys: DataFrame | None = None
    precedence: str | None = None
    replaces_table: bool = False
    indexes: Sequence[str] = ()

    def indexed_by(self, *columns: str) -> "Change":
        """Index ``columns`` for :meth:`TableStore.lookup` if this change creates the table."""
        if self.keys and not set(columns) <= set(self.keys):
            raise ValueError(f"only the keys {list(self.keys)} can be indexed")
        return dataclasses.replace(self, indexes=columns)


def append(rows: DataFrame) -> Change:
    """Append rows to a table that has no key columns."""
    return Change(rows)


def upsert(
    rows: DataFrame, keys: Sequence[str], delete: DataFrame | None = None
) -> Change:
    """Insert or update one row per key, and delete keys in ``delete`` that are not in ``rows``."""
    return Change(rows, keys, delete)


def upsert_if_greater(rows: DataFrame, keys: Sequence[str], column: str) -> Change:
    """Upsert, keeping the row with the highest ``column`` per key regardless of commit order.

    Nulls rank lowest.
    """
    return Change(rows, keys, precedence=column)


def replace(rows: DataFrame, keys: Sequence[str] = ()) -> Change:
    """Overwrite a table with ``rows``."""
    return Change(rows, keys, replaces_table=True)


class TableStore:
    """A versioned collection of named tables under one folder, opened at its latest version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._commits = HadoopPath(spark.sparkContext, f"{self.path}/commits")
        self.version = max(
            (int(name.split(".")[0]) for name in self._commits.names()), default=0
        )
        self._manifest = {"tables": {}, "properties": {}}
        if self.version:
            self._manifest = json.loads(
                (self._commits / f"{self.version}.json").read_text()
            )

    @property
    def properties(self) -> Mapping[str, Any]:
        """Small metadata values committed atomically with the tables."""
        return self._manifest["properties"]

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with the schema of ``like``."""
        if name in self:
            return self._resolve(self._manifest["tables"][name])
        if like is None:
            raise FileNotFoundError(f"{self.path} holds no table {name!r}")
        return like.limit(0)

    def lookup(self, name: str, rows: DataFrame, column: str) -> DataFrame:
        """Return the table's rows that match ``rows`` on ``column``. Null keys never match.

        If the column is indexed, only the matching partitions of the base are scanned.
        """
        table = self._manifest["tables"][name]
        schema = StructType.fromJson(table["schema"])
        index = table.get("indexes", {}).get(column)
        keys = materialize(
            rows.select(col(column).cast(schema[column].dataType)).distinct()
        )
        stored_rows = self._resolve(
            table, self._partitions(index, keys) if index else None
        )
        return skew_join(stored_rows, keys, column, "left_semi").select(*schema.names)

    def commit(self, changes: Mapping[str, Change], **properties: Any) -> None:
        """Commit ``changes`` atomically as a new version. Fails on a concurrent write conflict."""
        writes = [
            partial(self._write, name, change) for name, change in changes.items()
        ]
        updated_tables = dict(zip(changes, run_concurrently(self.spark, *writes)))
        manifest = {
            "tables": {**self._manifest["tables"], **updated_tables},
            "properties": {**self.properties, **properties},
        }
        (self._commits / f"{self.version + 1}.json").write([json.dumps(manifest)])
        self.version += 1
        self._manifest = manifest

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for retention cleanup."""
        tables = self._manifest["tables"].values()
        used = {folder for table in tables for folder in table["folders"]}
        used.update(
            x["folder"]
            for table in tables
            for x in table.get("indexes", {}).values()
            if x
        )
        existing = HadoopPath(self.spark.sparkContext, f"{self.path}/data").names()
        return [self._folder_path(folder) for folder in sorted(set(existing) - used)]

    def _write(self, name: str, change: Change) -> dict[str, Any]:
        table = self._manifest["tables"].get(name)
        merge_config = {"keys": list(change.keys), "precedence": change.precedence}
        if table is None or change.replaces_table:
            base_metadata = self._write_base(name, change.rows, change.indexes)
            return {
                **merge_config,
                "schema": change.rows.schema.jsonValue(),
                **base_metadata,
            }
        if any(table[option] != value for option, value in merge_config.items()):
            raise ValueError(f"table {name!r} was not created with {merge_config}")

        rows = change.rows.withColumn("_deleted", lit(False))
        if change.deleted_keys is not None:
            tombstones = change.deleted_keys.select(
                *change.keys, lit(True).alias("_deleted")
            )
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        rows = rows.withColumn("_version", lit(self.version + 1).cast("bigint"))
        table = {
            **table,
            "folders": [*table["folders"], self._write_folder(name, rows)],
        }
        return (
            self._compact(name, table) if len(table["folders"]) > MAX_FOLDERS else table
        )

    def _compact(self, name: str, table: Mapping[str, Any]) -> dict[str, Any]:
        """Compact the newest folders, skipping older ones larger than all later ones combined."""
        folders = table["folders"]
        context = self.spark.sparkContext
        sizes = [
            HadoopPath(context, self._folder_path(folder)).size() for folder in folders
        ]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        if not start:
            base_metadata = self._write_base(
                name, self._resolve(table), table.get("indexes", ())
            )
            return {**table, **base_metadata}
        compacted_folder = self._write_folder(name, self._scan(table, folders[start:]))
        return {**table, "folders": [*folders[:start], compacted_folder]}

    def _write_base(
        self, name: str, rows: DataFrame, index_cols: Iterable[str]
    ) -> dict[str, Any]:
        """Write a new base and its indexes; return the manifest's ``folders`` and ``indexes``."""
        folder = self._write_folder(name, rows)
        indexes = dict.fromkeys(index_cols)
        path = self._folder_path(folder)
        target_size = int(
            self.spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
        )
        n = min(
            HadoopPath(self.spark.sparkContext, path).size() // target_size,
            _MAX_PARTITIONS,
        )
        for column in indexes if n > 1 else ():
            base = self.spark.read.schema(rows.schema).parquet(path)
            index_folder = self._write_folder(
                name, _assign_salted_partitions(base, column, n), _PARTITION_COLUMN
            )
            indexes[column] = {"folder": index_folder, "n_partitions": n}
        return {"folders": [folder], "indexes": indexes}

    def _write_folder(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = f"{name}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(self._folder_path(folder))
        return folder

    def _folder_path(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _partitions(self, index: Mapping[str, Any], values: DataFrame) -> list[str]:
        """List the index partitions that may contain ``values``, a single-column DataFrame."""
        partition_ids = values.select(
            _hash_partition_id(values.columns[0], index["n_partitions"])
        ).distinct()
        required = {
            f"{_PARTITION_COLUMN}={part_id}" for (part_id,) in partition_ids.collect()
        }
        existing = HadoopPath(
            self.spark.sparkContext, self._folder_path(index["folder"])
        ).names()
        return [f"{index['folder']}/{name}" for name in existing if name in required]

    def _scan(self, table: Mapping[str, Any], folders: Sequence[str]) -> DataFrame:
        """Read raw rows with ``_deleted`` and ``_version``, which are null in the base folder."""
        schema = StructType.fromJson(table["schema"]).add("_deleted", "boolean")
        reader = self.spark.read.schema(schema.add("_version", "long"))
        return reader.parquet(*map(self._folder_path, folders))

    def _resolve(
        self, table: Mapping[str, Any], partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Merge on read: return unchanged base rows plus the current row for each changed key.

        ``partitions`` lists the folders to scan instead of the full base.
        """
        columns = StructType.fromJson(table["schema"]).names
        keys, (base_folder, *delta_folders) = table["keys"], table["folders"]
        base_folders = [base_folder] if partitions is None else partitions
        if not keys or not delta_folders:
            return self._scan(table, [*base_folders, *delta_folders]).select(*columns)
        base, changes = self._scan(table, base_folders), self._scan(
            table, delta_folders
        )
        join_condition = [base[key].eqNullSafe(changes[key]) for key in keys]
        unchanged_rows = base.join(changes, join_condition, "left_anti")
        order = [desc("_version"), "_deleted"]
        if table["precedence"]:
            order.insert(0, desc(table["precedence"]))
            changes = changes.unionByName(
                base.join(changes, join_condition, "left_semi")
            )
        merged_rows = top_per_key(changes, keys, order, 1).where("_deleted IS NOT TRUE")
        return unchanged_rows.unionByName(merged_rows).select(*columns)


def _assign_salted_partitions(
    base: DataFrame, column: str, n_partitions: int
) -> DataFrame:
    """Add the hash partition column and repartition, salting skewed partitions by their size."""
    n_tasks = max(n_partitions, base.sparkSession.sparkContext.defaultParallelism)
    partition_id = _hash_partition_id(column, n_partitions)
    rows_per_task = max(base.count() // n_tasks, 1)
    salt_counts = base.groupBy(partition_id).agg(
        expr(f"bigint(round(count(*) / {rows_per_task})) AS _n_lots")
    )
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index").alias("_row")
    return (
        base.select("*", partition_id, row_hash)
        .join(broadcast(salt_counts), _PARTITION_COLUMN)
        .selectExpr("*", "pmod(_row, greatest(_n_lots, 1)) AS _lot")
        .drop("_row", "_n_lots")
        .repartitionByRange(n_tasks, _PARTITION_COLUMN, "_lot")
        .drop("_lot")
    )


def _hash_partition_id(column: str, n_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(n_partitions)).alias(_PARTITION_COLUMN)
