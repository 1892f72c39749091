"""Atomic, manifest-based commits for Parquet tables.

A job writes its data to new folders and then creates a small, numbered manifest that lists the
folders of every table. Readers use the latest manifest, so they see all of a commit or none of it,
and files left by an interrupted job are never referenced. Nothing is overwritten or deleted.

    <root>/tables/<table>/write_id=<id>/    Parquet data, immutable
    <root>/files/<name>/<id>/               exports, pages and models, immutable
    <root>/commits/00000001.json            manifests; one writer at a time
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pulsemart.session import run_concurrently
from pulsemart.sources.folders import Folder, join_path

# Partition column that identifies each write to a table. IDs sort in write order.
WRITE_ID = "write_id"

# A table is fully compacted once it has more pending upserts than this.
MAX_PENDING_UPSERTS = 10
# Tiered compaction factor for unpartitioned, append-only tables: this many appends are merged into
# one folder, this many merged folders are merged again, and so on.
MERGED_AT_ONCE = 16


class _TableMetadata(NamedTuple):
    """Manifest entry for a table, which consists of the rows in ``writes`` whose ``key`` is not in a later upsert.

    ``restarts`` maps each overwritten partition to its earliest valid write ID. Older writes to it are ignored.
    """

    schema: dict
    partition_by: Sequence[str]
    writes: Sequence[str] = ()
    key: Sequence[str] = ()
    upserts: Sequence[str] = ()
    restarts: Mapping[str, str] | None = None
    deliveries: int = 1


class Snapshot:
    """A store's tables, files and job metadata (``notes``) as of one commit."""

    def __init__(self, spark: SparkSession, root: str, manifest: Mapping):
        self.spark = spark
        self.root = root
        self.notes = dict(manifest.get("notes", {}))
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        self._files = dict(manifest.get("files", {}))

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._files

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def folder(self, name: str) -> str:
        """Return the path of the folder attached under ``name``."""
        return join_path(self.root, self._files[name])

    def read(self, name: str) -> DataFrame:
        """Read a table with one scan and at most one join. Raises ``KeyError`` if the table does not exist."""
        if name not in self._tables:
            raise KeyError(f"No table {name} has been committed to {self.root}")
        table = self._tables[name]
        df = self._scan(name, table.writes)
        if table.restarts:
            min_write_ids = F.from_json(
                F.lit(json.dumps(table.restarts)), "map<string,string>"
            )
            df = df.filter(
                F.col(WRITE_ID)
                >= F.nvl(
                    F.try_element_at(min_write_ids, _build_partition_key(table)),
                    F.lit(""),
                )
            )
        if table.upserts:
            key_columns = [
                F.col(column).alias(f"{WRITE_ID}/{column}") for column in table.key
            ]
            latest_upserts_df = (
                self._scan(name, table.upserts)
                .groupBy(*key_columns)
                .agg(F.max(WRITE_ID).alias(f"{WRITE_ID}/"))
            )
            key_conditions = [
                F.col(column).eqNullSafe(F.col(f"{WRITE_ID}/{column}"))
                for column in table.key
            ]
            df = df.join(
                latest_upserts_df,
                [*key_conditions, F.col(WRITE_ID) < F.col(f"{WRITE_ID}/")],
                "left_anti",
            )
        return self._own_columns(name, df)

    def not_in(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Keys must not be null."""
        if name not in self:
            return df
        return df.join(self.read(name).select(*key), list(key), "left_anti").select(
            *df.columns
        )

    def _table_folder(self, name: str, *writes: str) -> str:
        return join_path(
            self.root,
            "tables",
            _safe_folder_name(name),
            *[f"{WRITE_ID}={write_id}" for write_id in writes],
        )

    def _scan(self, name: str, writes: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema).add(
            StructField(WRITE_ID, StringType())
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", self._table_folder(name)
        )
        return reader.parquet(
            *[self._table_folder(name, write_id) for write_id in writes]
        )

    def _own_columns(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        return (
            df.select(*StructType.fromJson(table.schema).names)
            if table.partition_by
            else df.drop(WRITE_ID)
        )


class Commit(Snapshot):
    """A set of writes that are published atomically. Reads through the commit include its own pending writes.

    Each write returns the written rows, read back from storage. Writes to different tables may run concurrently.
    """

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._add(name, _TableMetadata(df.schema.jsonValue(), partition_by), df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to the table. ``partition_by`` applies only when the table is created."""
        if name not in self:
            return self.replace(name, df, partition_by)
        appended_df = self._extend(name, df)
        table = self._tables[name]
        tier_write_count = (
            1 if table.upserts or table.partition_by else table.deliveries
        )
        while tier_write_count % MERGED_AT_ONCE == 0:
            recent_writes_df = self._own_columns(
                name, self._scan(name, table.writes[-MERGED_AT_ONCE:])
            )
            self._add(
                name,
                table._replace(writes=table.writes[:-MERGED_AT_ONCE]),
                recent_writes_df,
            )
            table = self._tables[name]
            tier_write_count = tier_write_count // MERGED_AT_ONCE
        return appended_df

    def append_new(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append the rows of ``df`` whose key is not already in the table."""
        return self.append(name, self.not_in(name, df, key))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``. Readers skip the older folders of those partitions."""
        written_df = self.append(name, df, partition_by)
        table = self._tables[name]
        min_write_ids = {
            partition: table.writes[-1]
            for (partition,) in written_df.select(_build_partition_key(table))
            .distinct()
            .collect()
        }
        self._tables[name] = table._replace(
            restarts={**(table.restarts or {}), **min_write_ids}
        )
        return written_df

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        replaced: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with a matching key. Only ``df`` is written (merge-on-read).

        If a key can end up with no rows, ``replaced`` must list every key being replaced.
        """
        if name not in self:
            return self.replace(name, df, partition_by)
        if list(self._tables[name].key or key) != list(key):
            raise ValueError(
                f"Table {name} is keyed by {self._tables[name].key}, not {key}"
            )
        keys_write_id = (
            None
            if replaced is None
            else self._write(name, self._tables[name], replaced.select(*key), "keys")
        )
        written_df = self._extend(name, df)
        table = self._tables[name]
        self._tables[name] = table._replace(
            key=key, upserts=[*table.upserts, keys_write_id or table.writes[-1]]
        )
        if len(table.upserts) >= MAX_PENDING_UPSERTS:
            self.replace(name, self.read(name), table.partition_by)
        return written_df

    def attach(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` to populate a new folder and register it as ``name``, replacing any previous one."""
        folder = join_path("files", _safe_folder_name(name), uuid.uuid4().hex)
        write_fn(join_path(self.root, folder))
        self._files[name] = folder

    def drop(self, name: str) -> None:
        """Remove the table or attached folder ``name`` from the manifest, if present. Its files are not deleted."""
        self._tables.pop(name, None)
        self._files.pop(name, None)

    def manifest(self) -> dict:
        """Build the manifest used to publish this commit."""
        tables = {name: table._asdict() for name, table in self._tables.items()}
        return {"tables": tables, "files": self._files, "notes": self.notes}

    def _extend(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        if StructType.fromJson(table.schema).simpleString() != df.schema.simpleString():
            raise ValueError(
                f"The columns of table {name} differ from {df.schema.simpleString()}"
            )
        return self._add(name, table._replace(deliveries=table.deliveries + 1), df)

    def _add(self, name: str, table: _TableMetadata, df: DataFrame) -> DataFrame:
        write_id = self._write(name, table, df, "rows")
        self._tables[name] = table._replace(writes=[*table.writes, write_id])
        return self._own_columns(name, self._scan(name, [write_id]))

    def _write(self, name: str, table: _TableMetadata, df: DataFrame, kind: str) -> str:
        # An upsert's "keys" write sorts before its "rows" write, so it only replaces rows from earlier writes.
        write_id = f"{len(table.writes):08d}-{kind}-{uuid.uuid4().hex}"
        df.write.partitionBy(*table.partition_by).parquet(
            self._table_folder(name, write_id)
        )
        return write_id


class Store:
    """A folder of tables and files that are modified only through atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._commits = Folder(spark, join_path(root, "commits"))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, which is empty if nothing has been committed."""
        return Snapshot(self.spark, self.root, self._manifest(self._newest()))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self, restore: bool = True) -> Iterator[Commit]:
        """Open a commit and publish its writes if the block exits without an exception.

        If ``restore`` is false, the commit starts empty instead of from the latest snapshot. Raises
        ``FileExistsError`` if another job has committed in the meantime.
        """
        latest_version = self._newest()
        commit = Commit(
            self.spark, self.root, self._manifest(latest_version) if restore else {}
        )
        yield commit
        self._commits.create_text(
            f"{latest_version + 1:08d}.json", json.dumps(commit.manifest())
        )

    def _newest(self) -> int:
        name = self._commits.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _manifest(self, number: int) -> dict:
        return (
            json.loads(self._commits.read_text(f"{number:08d}.json")) if number else {}
        )


def _build_partition_key(table: _TableMetadata) -> Column:
    return F.to_json(
        F.array(*[F.col(name).cast("string") for name in table.partition_by])
    )


def _safe_folder_name(name: str) -> str:
    """Return ``name`` if it is a simple identifier, otherwise its hash, since names can come from input data."""
    return (
        name
        if re.fullmatch(r"[a-z][a-z0-9_]{0,62}", name)
        else sha256(name.encode()).hexdigest()
    )
