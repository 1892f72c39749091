"""Helpers for folders on any Spark-accessible file system and for the cluster's shared scratch space."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

_working_folders: ContextVar[list[str] | None] = ContextVar(
    "working_folders", default=None
)


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


class Folder:
    """Wrapper around the session's Hadoop file system for listing a folder and reading and writing small text files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder matching a glob pattern, or None if none match."""
        sorted_matches = self._files.globStatus(self._hadoop_path(self._root, pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def read_text(self, name: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file. Raises ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(join_path(self.path, name))


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which all executors can reach.

    Only a local session without that setting gets a temporary folder of this machine.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsemart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared scratch space."""
    return join_path(
        get_shared_scratch_dir(spark),
        spark.sparkContext.applicationId,
        f"{purpose}-{uuid.uuid4().hex}",
    )


def written(
    rows: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Materialize rows as Parquet in the shared scratch space, where they survive executor loss, and read them back."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    if (scratch_paths := _working_folders.get()) is not None:
        scratch_paths.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporarily(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the DataFrame returned by ``build``, which is only valid inside the ``with`` block.

    Scratch tables that ``build`` materialized through ``written`` are deleted on exit.
    """
    scratch_paths: list[str] = []
    tracking_context = copy_context()
    tracking_context.run(_working_folders.set, scratch_paths)
    try:
        yield tracking_context.run(build)
    finally:
        for folder in (Folder(spark, path) for path in scratch_paths):
            folder._files.delete(folder._root, True)
