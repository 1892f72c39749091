"""Period-over-period comparison of the daily metrics.

Both periods and all metrics are computed in one scan and one aggregation of the wide table; only the result
is unpivoted to one row per metric. Every row of the daily table counts, including redelivered duplicates.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.dates import trailing_window_start, start_of_week, week_start
from pulsemart.functions.numbers import zero_if_null, percent_change, round_half_away
from pulsemart.operators.metrics import (
    KPI_METRICS,
    PERIOD_DAYS,
    Metrics,
    Periods,
    build_metric_structs,
)

RECENT_DAYS = 7

_PERIODS = ("current", "previous")


def compute_period_statistics(
    daily: DataFrame,
    periods: Periods,
    aggregates: Mapping[str, Sequence[str]],
    metrics: Metrics = KPI_METRICS,
    keys: Sequence[str] = ("user_id",),
    dates_may_conflict: bool = False,
) -> DataFrame:
    """Compute unrounded statistics per key and metric.

    ``has_current`` and ``has_previous`` flag whether the key has rows in each period.
    ``aggregates`` maps a period ('current', 'previous' or 'recent') to SQL function names; each produces
    a ``<period>_<function>`` column. ``latest`` and ``latest_date`` hold the latest non-null value in the
    current period and its date. If a date can have different values, set ``dates_may_conflict`` to break
    ties by the greatest value. This is opt-in because it adds a sort to every task.
    """
    stat_date = F.col("stat_date")
    period_flags = {
        "is_current": stat_date >= periods.current_start,
        "is_previous": stat_date < periods.current_start,
        "is_recent": stat_date >= trailing_window_start(periods.as_of, RECENT_DAYS),
    }

    def build_aggregates(column: str) -> list[Column]:
        value = f"double(`{column}`)"
        filter_clause = f"FILTER (WHERE is_current AND {value} IS NOT NULL)"
        sort_key = f"struct(stat_date, {value})" if dates_may_conflict else "stat_date"
        sql_exprs = [
            f"{function}({value}) FILTER (WHERE is_{period}) AS {period}_{function}"
            for period, functions in aggregates.items()
            for function in functions
        ]
        sql_exprs += [
            f"max(stat_date) {filter_clause} AS latest_date",
            f"max_by({value}, {sort_key}) {filter_clause} AS latest",
        ]
        return [F.expr(sql_expr) for sql_expr in sql_exprs]

    return (
        daily.filter(stat_date >= periods.previous_start)
        .withColumns(period_flags)
        .groupBy(*keys)
        .agg(
            build_metric_structs(metrics, build_aggregates).alias("metrics"),
            *[F.bool_or(f"is_{period}").alias(f"has_{period}") for period in _PERIODS],
        )
        .select(*keys, "has_current", "has_previous", F.inline("metrics"))
    )


def period_compare(
    daily: DataFrame,
    periods: Periods,
    metrics: Metrics = KPI_METRICS,
    keys: Sequence[str] = ("user_id",),
    dates_may_conflict: bool = False,
) -> DataFrame:
    """Compare each metric's mean, minimum, maximum and coverage with the previous period, and add its latest value.

    A previous period that contains only nulls has a count of 0; one with no rows has a null count.
    """
    comparisons = [
        column
        for stat in ("avg", "min", "max")
        for column in (
            _round_for_display(f"current_{stat}"),
            _round_for_display(f"previous_{stat}"),
            _rounded_percent_change(f"current_{stat}", f"previous_{stat}").alias(
                f"pct_diff_{stat}"
            ),
        )
    ]
    counts = {
        "current": F.col("current_count"),
        "previous": F.when(F.col("has_previous"), F.col("previous_count")),
    }
    coverage = [
        column
        for period, count in counts.items()
        for column in (
            count.alias(f"{period}_record_count"),
            round_half_away(count / periods.days * 100, 2).alias(
                f"{period}_record_pct"
            ),
        )
    ]
    aggregates = dict.fromkeys(_PERIODS, ("avg", "min", "max", "count"))
    statistics = compute_period_statistics(
        daily, periods, aggregates, metrics, keys, dates_may_conflict
    )
    return statistics.filter("has_current").select(
        *keys,
        "metric",
        *comparisons,
        F.col("latest_date").alias("current_latest_date"),
        _round_for_display("latest").alias("current_latest"),
        *coverage,
    )


def dashboard_figures(
    daily: DataFrame,
    periods: Periods,
    metrics: Metrics = KPI_METRICS,
    keys: Sequence[str] = ("user_id",),
    dates_may_conflict: bool = False,
) -> DataFrame:
    """Compare the current period's mean with the previous one, and the recent mean and latest value with the current mean."""
    aggregates = dict.fromkeys([*_PERIODS, "recent"], ("avg",))
    statistics = compute_period_statistics(
        daily, periods, aggregates, metrics, keys, dates_may_conflict
    )
    return statistics.filter("has_current").select(
        *keys,
        "metric",
        "latest_date",
        _round_for_display("latest").alias("latest_val"),
        _round_for_display("current_avg").alias("current_6w_avg"),
        _rounded_percent_change("current_avg", "previous_avg").alias("pct_diff_avg_6w"),
        _round_for_display("recent_avg").alias("avg_7d"),
        _rounded_percent_change("recent_avg", "current_avg").alias("pct_diff_7d_vs_6w"),
        _rounded_percent_change("latest", "current_avg").alias("pct_diff_latest_vs_6w"),
    )


def backfill_weekly_kpis(
    daily: DataFrame,
    since: date,
    as_of: date,
    period_weeks: int = PERIOD_DAYS // 7,
    metrics: Metrics = KPI_METRICS,
) -> DataFrame:
    """Backfill the period-over-period comparison of means for every Sunday from the week of ``since`` to ``as_of``.

    Daily rows are pre-aggregated by week, so only weekly totals are exploded to the Sundays they contribute to.
    """
    first_sunday = start_of_week(since) + timedelta(days=6)
    last_sunday = start_of_week(as_of + timedelta(days=1)) - timedelta(days=1)
    weekly_totals = (
        daily.filter(
            F.col("stat_date").between(
                trailing_window_start(first_sunday, 14 * period_weeks), last_sunday
            )
        )
        .groupBy("user_id", F.date_add(week_start("stat_date"), 6).alias("sunday"))
        .agg(
            *[F.sum(m).alias(f"{m}_sum") for m in metrics],
            *[F.count(m).alias(f"{m}_count") for m in metrics],
        )
    )
    is_current = F.col("weeks_later") < period_weeks
    period_totals = (
        weekly_totals.repartition("user_id")
        .withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(2 * period_weeks - 1)))
        )
        .withColumn("as_of", F.date_add("sunday", F.col("weeks_later") * 7))
        .filter(F.col("as_of").between(first_sunday, last_sunday))
        .groupBy("user_id", "as_of")
        .agg(
            *[
                F.sum(F.when(in_period, F.col(name))).alias(f"{period}_{name}")
                for period, in_period in (
                    ("current", is_current),
                    ("previous", ~is_current),
                )
                for name in weekly_totals.columns[2:]
            ]
        )
    )

    def build_total_columns(column: str) -> list[Column]:
        period_stats = [
            (period, stat) for period in _PERIODS for stat in ("sum", "count")
        ]
        return [
            zero_if_null(f"{period}_{column}_{stat}").alias(f"{period}_{stat}")
            for period, stat in period_stats
        ]

    return (
        period_totals.select(
            "user_id",
            "as_of",
            F.inline(build_metric_structs(metrics, build_total_columns)),
        )
        .filter(F.col("current_count") > 0)
        .select(
            "user_id",
            "metric",
            "as_of",
            *_build_mean_comparison_columns(),
            "current_count",
            "previous_count",
        )
    )


def compare_cohorts(
    daily: DataFrame,
    accounts: DataFrame,
    periods: Periods,
    metrics: Metrics = KPI_METRICS,
) -> DataFrame:
    """Compare period means for each age-decade cohort and for all accounts combined.

    Values are aggregated per account before the join, which also avoids distinct counts of accounts.
    """
    age_decades = accounts.select(
        "user_id", _get_age_decade(F.col("birth_date"), periods.as_of).alias("decade")
    )
    return (
        compute_period_statistics(
            daily, periods, dict.fromkeys(_PERIODS, ("sum", "count")), metrics
        )
        .join(age_decades, "user_id", "left")
        .withColumn(
            "cohort",
            F.explode(F.array(F.lit("all"), F.coalesce("decade", F.lit("unknown")))),
        )
        .groupBy("cohort", "metric")
        .agg(
            *[
                F.sum(f"{period}_{stat}").alias(f"{period}_{stat}")
                for period in _PERIODS
                for stat in ("sum", "count")
            ],
            *[
                F.count_if(F.col(f"{period}_count") > 0).alias(f"{period}_accounts")
                for period in _PERIODS
            ],
        )
        .filter(F.col("current_accounts") > 0)
        .select(
            "cohort",
            "metric",
            *_build_mean_comparison_columns(),
            "current_accounts",
            "previous_accounts",
        )
    )


def _get_age_decade(birth_date: Column, as_of: date) -> Column:
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    age = as_of.year - F.year(birth_date) - is_before_birthday.cast("int")
    return F.when(
        birth_date <= as_of, F.concat((age - age % 10).cast("string"), F.lit("s"))
    )


def _build_mean_comparison_columns() -> list[Column]:
    current_avg, previous_avg = (
        F.try_divide(f"{period}_sum", f"{period}_count") for period in _PERIODS
    )
    return [
        round_half_away(current_avg, 2).alias("current_avg"),
        round_half_away(previous_avg, 2).alias("previous_avg"),
        round_half_away(percent_change(current_avg, previous_avg), 2).alias(
            "pct_diff_avg"
        ),
    ]


def _round_for_display(column: str) -> Column:
    return round_half_away(F.col(column), 2).alias(column)


def _rounded_percent_change(value_column: str, baseline_column: str) -> Column:
    return round_half_away(
        percent_change(F.col(value_column), F.col(baseline_column)), 2
    )
