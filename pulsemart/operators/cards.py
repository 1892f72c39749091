"""Dashboard display values, precomputed from the published documents so the frontend needs no calculations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import format_iso_timestamp
from pulsemart.functions.numbers import zero_if_null, round_half_away, round_half_up
from pulsemart.functions.text import contains_any, default_if_null, plain_number
from pulsemart.operators.documents import (
    KPI_DASHBOARD,
    WEEK_HISTORY,
    WEEK_PROGRESS,
    explode_documents,
)
from pulsemart.operators.goals import WEEKLY_GOALS

# A decrease is an improvement for metrics whose name contains one of these keywords.
LOWER_IS_BETTER = ("Stress", "Fat", "Age", "Weight", "Rate")
# Goals whose name contains one of these keywords are measured in minutes, all others in sessions.
MINUTE_UNIT_KEYWORDS = ("Cardio", "Sauna", "Minutes")
# Abbreviations for metric names that are too long for a card.
SHORT_NAMES = {"Resting Heart Rate": "Resting HR"}
# Maps each KPI card view to its value column and percent change column.
CARD_VIEWS = {
    "6w-avg": ("current_6w_avg", "pct_diff_avg_6w"),
    "1w-avg": ("avg_7d", "pct_diff_7d_vs_6w"),
    "latest": ("latest_val", "pct_diff_latest_vs_6w"),
}
MAX_BAR_WIDTH = 100.0


def kpi_cards(documents: DataFrame) -> DataFrame:
    """Build one row per metric and card view, with display text and a good, bad or neutral change status."""
    views = [
        F.struct(
            F.lit(name).alias("view_name"),
            F.col(value_col).alias("value"),
            F.col(change_col).alias("change"),
        )
        for name, (value_col, change_col) in CARD_VIEWS.items()
    ]
    change = F.col("change")
    increased = F.when(change != 0, change > 0)
    improved = increased != contains_any(F.col("metric"), LOWER_IS_BETTER)
    arrow = F.when(increased, "▲ ").when(~increased, "▼ ")
    return (
        explode_documents(documents, KPI_DASHBOARD)
        .select("user_id", "metric", "latest_date", F.inline(F.array(*views)))
        .select(
            "user_id",
            "metric",
            "view_name",
            F.col("metric").alias("display_name"),
            default_if_null(F.col("latest_date").cast("string"), "").alias("date_text"),
            default_if_null(plain_number(F.col("value")), "-").alias("value_text"),
            default_if_null(
                F.concat(arrow, plain_number(change), F.lit("%")), "- 0%"
            ).alias("diff_text"),
            F.when(increased, "up").when(~increased, "down").alias("direction"),
            F.when(improved, "good")
            .when(~improved, "bad")
            .otherwise("neutral")
            .alias("status"),
        )
        .replace(SHORT_NAMES, subset=["display_name"])
    )


def goal_cards(documents: DataFrame) -> DataFrame:
    """Build one card per weekly goal. An overflow bar shows progress beyond the target."""
    percent = F.col("percent")
    unit = F.when(
        contains_any(F.col("goal_name"), MINUTE_UNIT_KEYWORDS), "minutes"
    ).otherwise("sessions")
    return (
        explode_documents(documents, WEEK_PROGRESS)
        .withColumn("percent", _to_percent("percentage"))
        .select(
            "user_id",
            "goal_name",
            F.concat("goal_name", F.lit(":")).alias("title"),
            F.concat_ws(
                " ",
                _format_integer(F.col("progress")),
                F.lit("/"),
                _format_integer(F.col("target")),
                unit,
            ).alias("units_text"),
            _cap_bar_width(percent).alias("bar_width"),
            (percent >= MAX_BAR_WIDTH).alias("is_complete"),
            F.when(
                percent > MAX_BAR_WIDTH,
                _cap_bar_width(round_half_up(percent - MAX_BAR_WIDTH, 2)),
            ).alias("overflow_width"),
            default_if_null(
                F.concat(F.lit("Last: "), format_iso_timestamp(F.col("last_recorded"))),
                "No records yet",
            ).alias("footer"),
        )
    )


def history_bars(documents: DataFrame) -> DataFrame:
    """Build one row of progress bars per week, latest first. The first row also includes the headline total."""
    is_latest = F.col("entry_no") == 1
    completion = zero_if_null("total_completion_pct")
    return explode_documents(documents, WEEK_HISTORY).select(
        "user_id",
        "week_start",
        F.col("entry_no").alias("row_no"),
        *[
            _cap_bar_width(_to_percent(f"{goal.key}_pct")).alias(f"{goal.key}_width")
            for goal in WEEKLY_GOALS
        ],
        _cap_bar_width(_to_percent("total_completion_pct")).alias("total_width"),
        F.when(
            is_latest, F.concat(_format_integer(completion * 100), F.lit("%"))
        ).alias("headline_text"),
        F.when(is_latest, completion >= 1).alias("headline_complete"),
    )


def build_page_items(documents: DataFrame) -> DataFrame:
    """Build all dashboard items for each account, numbered within the 'kpis', 'week' and 'history' tabs."""

    def build_key_columns(tab: str, *order_by: Column | str) -> list[Column | str]:
        item_no = (
            F.row_number().over(Window.partitionBy("user_id").orderBy(*order_by))
            if order_by
            else F.col("row_no")
        )
        return ["user_id", F.lit(tab).alias("tab"), item_no.alias("item_no")]

    def alias_exprs(**exprs: str) -> list[Column]:
        return [F.expr(expr).alias(name) for name, expr in exprs.items()]

    kpis = kpi_cards(documents).select(
        *build_key_columns("kpis", "metric", "view_name"),
        *alias_exprs(
            title="display_name",
            view_name="view_name",
            value_text="value_text",
            note_text="diff_text",
        ),
        "status",
    )
    week = goal_cards(documents).select(
        *build_key_columns("week", "goal_name"),
        "title",
        *alias_exprs(value_text="units_text", note_text="footer"),
        "bar_width",
    )
    history = history_bars(documents).select(
        *build_key_columns("history"),
        *alias_exprs(
            title="string(week_start)",
            value_text="headline_text",
            bar_width="total_width",
        ),
    )
    return kpis.unionByName(week, allowMissingColumns=True).unionByName(
        history, allowMissingColumns=True
    )


def _to_percent(fraction_col: str) -> Column:
    return round_half_away(zero_if_null(fraction_col) * 100, 2)


def _cap_bar_width(percent: Column) -> Column:
    return F.least(percent, F.lit(MAX_BAR_WIDTH))


def _format_integer(value: Column) -> Column:
    return plain_number(round_half_up(value))
