"""Cached dashboard documents, each storing an account's rows for one view as an ordered JSON array."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import timestamp_literal
from pulsemart.functions.json_text import serialize_json

DOCUMENT_KEY = ["user_id", "doc_id"]
DOCUMENT_SCHEMA = """user_id bigint, doc_id string, entry_count int, labels array<string>, figures array<double>,
    updated_at timestamp_ntz, data string"""


@dataclass(frozen=True)
class DocumentKind:
    """Configuration for serializing a view as a document.

    ``label`` names the column that entries are sorted by, and ``figure`` names the headline value column.
    ``reader_schema`` declares the fields that consumers of the document rely on.
    """

    doc_id: str
    label: str
    figure: str
    reader_schema: str
    descending: bool = False


HEALTH_KPIS = DocumentKind(
    "health_kpis",
    "metric",
    "current_avg",
    "metric string, current_avg double, previous_avg double, pct_diff_avg double",
)
KPI_DASHBOARD = DocumentKind(
    "kpi_dashboard",
    "metric",
    "current_6w_avg",
    """metric string, latest_date date, latest_val double, current_6w_avg double, pct_diff_avg_6w double,
       avg_7d double, pct_diff_7d_vs_6w double, pct_diff_latest_vs_6w double""",
)
WEEK_PROGRESS = DocumentKind(
    "week_progress",
    "goal_name",
    "percentage",
    "goal_name string, progress double, target bigint, last_recorded timestamp_ntz, percentage double",
)
WEEK_HISTORY = DocumentKind(
    "week_progress_historical",
    "week_start",
    "total_completion_pct",
    """week_start date, cardio_pct double, sauna_pct double, flexibility_pct double, strength_pct double,
       total_completion_pct double""",
    descending=True,
)
KINDS = (HEALTH_KPIS, KPI_DASHBOARD, WEEK_PROGRESS, WEEK_HISTORY)


def to_documents(
    kind: DocumentKind,
    view: DataFrame,
    published_at: datetime,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Build one document per account. Views have one row per metric, goal or week, so collected arrays stay small.

    If ``accounts`` is given, exactly those accounts get documents; those with no rows in the view get empty ones.
    """
    entry = F.struct(
        F.col(kind.label).cast("string").alias("label"),
        F.col(kind.figure).alias("figure"),
        serialize_json(F.struct(*view.drop("user_id").columns)).alias("json"),
    )
    grouped = view.groupBy("user_id").agg(
        F.sort_array(F.collect_list(entry), not kind.descending).alias("entries")
    )
    if accounts is not None:
        grouped = accounts.select("user_id").join(grouped, "user_id", "left")
    return grouped.withColumn("entries", F.coalesce("entries", F.array())).select(
        "user_id",
        F.lit(kind.doc_id).alias("doc_id"),
        F.size("entries").alias("entry_count"),
        F.col("entries.label").alias("labels"),
        F.col("entries.figure").alias("figures"),
        timestamp_literal(published_at).alias("updated_at"),
        F.concat(F.lit("["), F.array_join("entries.json", ","), F.lit("]")).alias(
            "data"
        ),
    )


def explode_documents(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Explode documents of one kind into entries numbered from 1. Missing or empty documents yield no rows."""
    entries = F.from_json("data", f"array<struct<{kind.reader_schema}>>")
    return (
        documents.filter(F.col("doc_id") == kind.doc_id)
        .select("user_id", F.posexplode(entries).alias("index", "entry"))
        .select("user_id", (F.col("index") + 1).alias("entry_no"), "entry.*")
    )


def extract_headline_values(
    documents: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the label and headline value of every document entry without parsing the JSON."""
    entries = F.posexplode(F.arrays_zip("labels", "figures")).alias("index", "entry")
    return documents.select(*DOCUMENT_KEY, *keep, entries).select(
        *DOCUMENT_KEY,
        (F.col("index") + 1).alias("entry_no"),
        F.col("entry.labels").alias("label"),
        F.col("entry.figures").alias("figure"),
        *keep,
    )
