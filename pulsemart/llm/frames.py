"""DataFrame helpers shared by the operators. All of them execute in the JVM, without Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.operators.skew import get_shuffle_partitions
from pulsemart.sources.folders import written

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# At most this many keys can each account for more than 0.1% of a table's rows.
MAX_HOT_KEYS = 1_000
_ROWS_PER_SALT = 250
_SALTS_PER_TASK = 4


def staged(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage so that they survive executor loss.

    Upstream shuffle files are cleaned up once the write completes, unless the session has its own cleanup setting.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return written(rows, purpose, compression=compression)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written(rows, purpose, compression=compression)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column of the same name."""
    name = unique_column_name(rows, "_fields")
    nested = rows.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    rows: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` by left-joining ``lookup`` (unique key, value) on ``key``. Unmatched rows get null.

    ``rows`` may have any other columns. A shuffle hash join is used to avoid sorting wide rows.
    """
    key_name = unique_column_name(rows, f"{name}_key")
    return rows.join(
        lookup.toDF(key_name, name).hint("shuffle_hash"), key == F.col(key_name), "left"
    ).drop(key_name)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.col(id_column).isNull().alias("has_no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join that mitigates skew by salting hot keys and replicating their lookup rows.

    ``sizes`` optionally provides a precomputed row ``count`` per join key. It affects only the plan, not the result.
    """
    sizes = rows.groupBy(*on).count() if sizes is None else sizes
    target_salts = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT),
        F.lit(_SALTS_PER_TASK * get_shuffle_partitions(rows)),
    )
    top_keys = (
        sizes.filter(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"), *on)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        top_keys.select(*on, target_salts.cast("int").alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, list(on), "left").withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), n_salts)
    )
    replicated = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
