"""Read and write the exporter's staging folders: ``<root>/<user_id>/<yyyyMMddTHHmmss>/<file name>``.

Each leaf folder holds one export run and must be created atomically, e.g. by moving it into place.
Reading the folders yields the same files as the ``export_files`` table, where they are archived.

Spark's file sources skip empty files and names that start with a dot or an underscore, but such CSV
files must either load or fail their run. The executors therefore list and open files with PyArrow.
"""

import io
import logging
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import cache, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.functions.csv_text import split_csv_stream, format_cell
from pulsemart.functions.dates import parse_time, timestamp_literal
from pulsemart.operators.csv_files import (
    CSV_EXTENSION,
    DECLARED_TABLES,
    FILE_KEY,
    is_csv,
)
from pulsemart.operators.skew import get_shuffle_partitions
from pulsemart.sources.files import to_arrow_uri, write_files
from pulsemart.sources.folders import Folder, written

_STAGED_PATH_PATTERN = r"\A(-?\d+)/(\d{8}T\d{6}(?:\.\d+)?)/([^/]+)\z"
_TEXT_BATCH_SIZE = 32
_PIECE_BYTES = 1 << 18
# Maximum number of paths to log for files outside a run folder. ``list_staging_folders`` returns all of them.
_MAX_LOGGED_UNEXPECTED_FILES = 20

logger = logging.getLogger(__name__)


def list_staging_folders(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` with user_id, exported_at, file_name, relative ``path`` and an ``is_in_run`` flag."""
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"There is no staging folder {root}")
    uri = to_arrow_uri(spark, root)

    def list_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, base_path = fs.FileSystem.from_uri(uri)
            for batch in batches:
                results = []
                for entry in batch.to_pylist():
                    if not entry["is_folder"]:
                        results.append(entry)
                        continue
                    for info in file_system.get_file_info(
                        fs.FileSelector(base_path + entry["path"], recursive=recursive)
                    ):
                        results.append(
                            {
                                "path": info.path[len(base_path) :],
                                "is_folder": info.type == fs.FileType.Directory,
                            }
                        )
                yield pa.RecordBatch.from_pylist(results, batch.schema)

        return entries_df.mapInArrow(list_partition, entries_df.schema)

    def extract_path_segment(group_index: int) -> Column:
        return F.regexp_extract("path", _STAGED_PATH_PATTERN, group_index)

    account_dirs_df = list_folders(
        spark.range(1, numPartitions=1).selectExpr("'' AS path", "true AS is_folder"),
        False,
    )
    files = list_folders(
        account_dirs_df.repartition(get_shuffle_partitions(account_dirs_df), "path"),
        True,
    ).filter("NOT is_folder")
    run_timestamp = F.regexp_replace(
        extract_path_segment(2), r"\A(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    listing_df = files.select(
        F.regexp_replace("path", r"\A/", "").alias("path")
    ).select(
        extract_path_segment(1).try_cast("bigint").alias("user_id"),
        parse_time(run_timestamp).alias("exported_at"),
        extract_path_segment(3).alias("file_name"),
        "path",
    )
    return listing_df.withColumn(
        "is_in_run", F.isnotnull("user_id") & F.isnotnull("exported_at")
    )


def find_staged_files(spark: SparkSession, root: str) -> DataFrame:
    """Return user_id, exported_at, file_name and ``location`` for each file in a run, and warn about other files.

    The listing is materialized once so that every step of a load sees the same files. A load that
    receives these rows opens only the files it needs.
    """
    listing_df = written(list_staging_folders(spark, root), "staging")
    unexpected_df = listing_df.filter("NOT is_in_run").select("path")
    if sample_rows := unexpected_df.orderBy("path").take(_MAX_LOGGED_UNEXPECTED_FILES):
        paths = ", ".join(path for (path,) in sample_rows)
        logger.warning(
            "%d files lie outside <user_id>/<yyyyMMddTHHmmss> and cannot load: %s",
            unexpected_df.count(),
            paths,
        )
    location = F.struct(F.lit(to_arrow_uri(spark, root)).alias("root"), "path")
    return listing_df.filter("is_in_run").select(*FILE_KEY, location.alias("location"))


def with_file_text(files: DataFrame) -> DataFrame:
    """Add ``file_text`` by reading each ``location``, unless the column already exists. Only CSV files are opened."""
    return (
        files
        if "file_text" in files.columns
        else read_file_chunks(files, F.lit(False)).drop("location", "records_before")
    )


def read_file_chunks(
    files: DataFrame, is_splittable: Column | None = None
) -> DataFrame:
    """Like ``with_file_text``, but read large files as one row per chunk to avoid holding them fully in memory.

    Each chunk contains the header and complete records. ``records_before`` counts the records in earlier chunks.
    """
    if "file_text" in files.columns:
        return files
    chunk_bytes = _PIECE_BYTES

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_file_system = cache(fs.FileSystem.from_uri)

        def read_chunks(
            location: dict | None, should_split: bool
        ) -> Iterator[tuple[int, bytes | None]]:
            if location is None:
                yield 0, None
                return
            file_system, base_path = get_file_system(location["root"])
            with file_system.open_input_stream(
                f"{base_path}/{location['path']}", compression=None
            ) as file:
                yield from (
                    split_csv_stream(io.BufferedReader(file), chunk_bytes)
                    if should_split
                    else [(0, file.read())]
                )

        for batch in batches:
            file_chunks = map(
                read_chunks, batch["location"].to_pylist(), batch["is_cut"].to_pylist()
            )
            for chunk_batch in batched(
                (
                    (i, *chunk)
                    for i, chunks in enumerate(file_chunks)
                    for chunk in chunks
                ),
                _TEXT_BATCH_SIZE,
            ):
                row_indices, record_offsets, content = zip(*chunk_batch)
                output_batch = batch.take(list(row_indices)).append_column(
                    "records_before", pa.array(record_offsets, pa.int32())
                )
                yield output_batch.append_column(
                    "content", pa.array(content, pa.binary())
                )

    # Repartition by a hash of the key. With the key itself, the output of a join on that key would not be
    # reshuffled and would stay in the few partitions needed to hold just the file names.
    repartitioned_df = files.repartition(
        get_shuffle_partitions(files), F.xxhash64(*FILE_KEY)
    )
    should_split = F.lit(True) if is_splittable is None else is_splittable
    repartitioned_df = repartitioned_df.withColumns(
        {"location": F.when(is_csv(), F.col("location")), "is_cut": should_split}
    )
    chunk_schema = StructType.fromDDL("records_before int, content binary")
    chunks_df = repartitioned_df.mapInArrow(
        read_partition, StructType([*repartitioned_df.schema, *chunk_schema])
    )
    return chunks_df.withColumn(
        "file_text", F.make_valid_utf8(F.col("content").cast("string"))
    ).drop("is_cut", "content")


def read_staging_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all staged files with the ``export_files`` schema. ``file_text`` is null for non-CSV files."""
    return with_file_text(find_staged_files(spark, root))


def write_staging_folders(export_files: DataFrame, root: str) -> None:
    """Restore archived files to staging folders so that their runs can be replayed or inspected."""
    files = export_files.select(
        _build_staged_path().alias("path"), F.col("file_text").alias("content")
    )
    write_files(files.dropDuplicates(["path"]), root)


def write_runs(
    tables: Mapping[str, DataFrame], exported_at: datetime, root: str
) -> None:
    """Export a subset of ``DECLARED_TABLES`` as one run per account, in the format the load job expects.

    An account that appears in any table gets a file for every table, header-only if it has no rows there.
    Each file is written by a single task, which streams its records from a sort that can spill to disk.
    """

    def build_lines(
        df: DataFrame, table_name: str, line: Column, is_record: bool
    ) -> DataFrame:
        keyed_df = df.withColumns(
            {
                "exported_at": timestamp_literal(exported_at),
                "file_name": F.lit(table_name + CSV_EXTENSION),
            }
        )
        return keyed_df.select(
            _build_staged_path(), F.lit(is_record), F.concat(line, F.lit("\n"))
        )

    accounts_df = reduce(
        DataFrame.union, [df.select("user_id") for df in tables.values()]
    ).distinct()
    line_dfs = []
    for table_name, df in tables.items():
        columns = DECLARED_TABLES[table_name]
        record = F.concat_ws(
            ",",
            *[format_cell(F.col(column.name), column.cell_type) for column in columns],
        )
        header = F.lit(",".join(column.header for column in columns))
        line_dfs += [
            build_lines(accounts_df, table_name, header, False),
            build_lines(df, table_name, record, True),
        ]
    files = reduce(DataFrame.union, line_dfs).toDF("path", "is_record", "content")
    write_files(
        files.repartition(get_shuffle_partitions(files), "path").sortWithinPartitions(
            *files.columns
        ),
        root,
    )


def _build_staged_path() -> Column:
    run_timestamp = F.translate(F.col("exported_at").cast("string"), " -:", "T")
    return F.concat_ws("/", F.col("user_id").cast("string"), run_timestamp, "file_name")
