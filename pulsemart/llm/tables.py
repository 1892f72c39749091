"""Readers for the corpus tables. Each is a Parquet file or directory ``<name>.parquet`` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.sources.folders import Folder, join_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Spark does not create input splits smaller than this, even when cores are idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for text processing, repartitioning it if it is too small to give every core an input split."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, join_path(data_dir, f"{name}.parquet")).size()
        < n_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(n_cores) if is_small else df
