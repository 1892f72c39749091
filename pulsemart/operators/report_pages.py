"""Render health reports as self-contained HTML pages, using column expressions that run on the executors."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.text import (
    escape_html,
    default_if_null,
    plain_number,
    null_if_empty,
    format_thousands,
)
from pulsemart.operators.wellness import step_goal_percent

_HTML_HEADER = """<!DOCTYPE html>
<html lang="en">
<meta charset="utf-8">
<style>
body { font: 16px/1.5 system-ui, sans-serif; max-width: 52rem; margin: 2rem auto; padding: 0 1rem; }
dl { display: grid; grid-template-columns: max-content auto; gap: 0.25rem 1rem; }
dt, th { font-weight: 600; text-align: left; }
table { border-collapse: collapse; width: 100%; }
td, th { border-bottom: 1px solid #ccc; padding: 0.25rem 0.5rem; overflow-wrap: anywhere; }
.notice, footer { color: #666; }
</style>
"""
_HTML_FOOTER = "<footer>These figures come from a wearable device and are not medical advice.</footer>\n</html>\n"


def render_pages(reports: DataFrame) -> DataFrame:
    """Render one page per report, returning ``user_id``, the file ``path``, ``empty_sections`` titles and ``html``.

    A section without data shows a notice instead. All text from the data is HTML-escaped. Files are
    sharded into directories by the last two digits of the account id.
    """
    sections = {
        "Today": (_render_today(), "No summary has arrived for this day."),
        "Health metrics": (
            _render_metrics(),
            "No health metrics have arrived for this day.",
        ),
        "Last seven days": (
            _render_trend(),
            "No daily summaries have arrived for these days.",
        ),
        "Recent activities": (
            _render_activities(),
            "No activities have been recorded.",
        ),
        "Devices": (_render_devices(), "No devices are registered."),
    }
    contents = [F.col("contents")[index] for index in range(len(sections))]
    body = [
        _concat(
            f"<section>\n<h2>{title}</h2>\n",
            default_if_null(content, f'<p class="notice">{notice}</p>'),
            "\n</section>\n",
        )
        for content, (title, (_, notice)) in zip(contents, sections.items())
    ]
    heading = _concat("Health report: ", escape_html(F.col("full_name")))
    subtitle = _concat(
        F.col("report_date").cast("string"),
        ", units: ",
        escape_html(F.col("unit_system")),
    )
    page = _concat(
        _HTML_HEADER,
        _wrap_in_tag("title", heading),
        "\n",
        _wrap_in_tag("h1", heading),
        _wrap_in_tag("p", subtitle),
        "\n",
        *body,
        _HTML_FOOTER,
    )
    empty_section_titles = F.array(
        *[F.when(content.isNull(), title) for content, title in zip(contents, sections)]
    )
    return reports.withColumn(
        "contents", F.array(*[content for content, _ in sections.values()])
    ).select(
        "user_id",
        F.format_string(
            "%02d/health_report_%d.html", F.pmod("user_id", 100), "user_id"
        ).alias("path"),
        F.array_compact(empty_section_titles).alias("empty_sections"),
        page.alias("html"),
    )


def _render_today() -> Column:
    steps, goal = F.col("steps"), F.col("step_goal")
    return _render_definition_list(
        {
            "Steps": format_thousands(steps),
            "Step goal": _concat(
                format_thousands(step_goal_percent(steps, goal)),
                "% of ",
                format_thousands(goal),
            ),
            "Calories": _format_with_unit(F.col("calories"), "kcal"),
            "Active calories": _format_with_unit(F.col("active_calories"), "kcal"),
            "Distance": _format_with_unit(F.col("distance_km"), "km"),
        }
    )


def _render_metrics() -> Column:
    return _render_definition_list(
        {
            "Resting heart rate": _format_with_unit(F.col("resting_hr"), "bpm"),
            "Highest heart rate": _format_with_unit(F.col("max_hr"), "bpm"),
            "Sleep": _format_with_unit(F.col("sleep_hours"), "h"),
            "Deep sleep": _format_with_unit(F.col("deep_sleep_hours"), "h"),
            "Average stress": plain_number(F.col("avg_stress")),
            "Highest stress": plain_number(F.col("max_stress")),
            "Energy charged": plain_number(F.col("charged")),
            "Energy drained": plain_number(F.col("drained")),
        }
    )


def _render_trend() -> Column:
    return _render_table(
        "trend",
        {
            "Date": lambda day: day["trend_date"].cast("string"),
            "Steps": lambda day: format_thousands(day["steps"]),
            "Calories": lambda day: _format_with_unit(day["calories"], "kcal"),
            "Distance": lambda day: _format_with_unit(day["distance_km"], "km"),
        },
    )


def _render_activities() -> Column:
    return _render_table(
        "recent_activities",
        {
            "Activity": lambda card: escape_html(card["title"]),
            "Date": lambda card: card["date_text"],
            "Duration": lambda card: _format_with_unit(card["duration_min"], "min"),
            "Distance": lambda card: _format_with_unit(card["distance_km"], "km"),
            "Calories": lambda card: _format_with_unit(card["calories"], "kcal"),
            "Heart rate": lambda card: _format_with_unit(card["average_hr"], "bpm"),
        },
    )


def _render_devices() -> Column:
    return _render_table(
        "devices",
        {
            "Device": lambda device: escape_html(device["name"]),
            "Model": lambda device: escape_html(device["model"]),
            "Software": lambda device: escape_html(device["software"]),
        },
    )


def _render_definition_list(values_by_label: Mapping[str, Column]) -> Column:
    """Render the non-null values as a definition list, or return null if all values are null."""
    entries = [
        _concat(f"<dt>{label}</dt>", _wrap_in_tag("dd", value))
        for label, value in values_by_label.items()
    ]
    return _wrap_in_tag("dl", null_if_empty(F.concat_ws("\n", *entries)))


def _render_table(
    array_column: str, cell_renderers: Mapping[str, Callable[[Column], Column]]
) -> Column:
    """Render an array column as a table with one row per element, or return null if the array is empty."""
    header = "".join(f"<th>{title}</th>" for title in cell_renderers)
    rows = F.transform(
        array_column,
        lambda row: _wrap_in_tag(
            "tr",
            _concat(
                *[_wrap_in_tag("td", render(row)) for render in cell_renderers.values()]
            ),
        ),
    )
    return F.when(
        F.size(array_column) > 0,
        _wrap_in_tag(
            "table", _concat(f"<tr>{header}</tr>\n", F.array_join(rows, "\n"))
        ),
    )


def _format_with_unit(value: Column, unit: str) -> Column:
    return _concat(plain_number(value), f" {unit}")


def _wrap_in_tag(tag: str, content: Column) -> Column:
    return _concat(f"<{tag}>", content, f"</{tag}>")


def _concat(*parts: Column | str) -> Column:
    """Concatenate string literals and columns. The result is null if any column is null."""
    return F.concat(*[F.lit(part) for part in parts])
