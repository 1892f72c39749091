"""A sink that writes named text files from the executors, since Spark's built-in sinks generate their own names."""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pulsemart.sources.folders import Folder

_BUFFER_BYTES = 1 << 16


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to an Arrow URI. Supports any Arrow file system: a shared mount, HDFS, S3 or GCS."""
    return re.sub(r"^s3[an]:", "s3:", Folder(spark, folder).uri()).removeprefix("file:")


def write_files(files: DataFrame, folder: str) -> None:
    """Write the ``content`` of each row as UTF-8 to its relative ``path`` under ``folder``.

    Consecutive rows in a partition with the same path are streamed as chunks of one file, without buffering it all.
    Each file is written to a temporary path and renamed once complete, so a failed or retried task never leaves a
    partial file at the target path.
    """
    uri = to_arrow_uri(files.sparkSession, folder)

    def concat_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
        paths = pc.run_end_encode(batch["path"])
        contents = batch["content"]
        chunks = pa.ListArray.from_arrays([0, *paths.run_ends.to_pylist()], contents)
        return zip(
            paths.values.to_pylist(),
            pc.binary_join(chunks, pa.scalar("", contents.type)).to_pylist(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in concat_chunks(batch))
        for path, chunks in groupby(rows, key=lambda row: row[0]):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"Not a plain relative path: {path!r}")
            parent = f"{root}/{path}".rpartition("/")[0]
            temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
            file_system.create_dir(parent)
            with file_system.open_output_stream(
                temp_path, buffer_size=_BUFFER_BYTES
            ) as stream:
                for _, content in chunks:
                    stream.write(content.encode())
            file_system.move(temp_path, f"{root}/{path}")
            yield pa.record_batch({"path": [path]})

    written_paths = files.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("append").save()
