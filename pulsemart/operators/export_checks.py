"""Control totals and check values for reconciling exported files with their source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import date_of
from pulsemart.functions.numbers import zero_if_null, total


def compute_control_totals(
    df: DataFrame, table_name: str, date_column: str, amount_column: str
) -> DataFrame:
    """Compute per-account control totals that detect lost rows, nulls, text, dates or numbers in an export."""
    text_length = sum(
        (
            zero_if_null(F.length(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        ),
        F.lit(0),
    )
    return df.groupBy(F.lit(table_name).alias("table_name"), "user_id").agg(
        F.count("*").alias("row_count"),
        F.sum(_count_nulls(df)).alias("null_cells"),
        F.sum(text_length).alias("text_length"),
        F.min(date_of(date_column)).alias("first_date"),
        F.max(date_of(date_column)).alias("last_date"),
        total(amount_column).alias("amount"),
    )


def extract_activity_check_values(documents: DataFrame) -> DataFrame:
    """Extract the values used to verify that each activity read back from JSON was written correctly."""
    return documents.select(
        "activity_id",
        "user_id",
        F.col("start_time").alias("start_text"),
        F.col("synced_at").alias("synced_text"),
        "activity_name",
        "duration_min",
        F.array_size("exercise_sets").alias("exercise_count"),
        _count_nulls(documents).alias("null_fields"),
    )


def _count_nulls(df: DataFrame) -> Column:
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in df.columns))
