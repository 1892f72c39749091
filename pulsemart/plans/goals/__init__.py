"""Plans for the four fixed weekly goals and user-defined goals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs import restatement
from pulsemart.operators import goal_trends, goals, own_goals
from pulsemart.plans.defaults import AS_OF, FIRST_DAY, NOW, get_output_store
from pulsemart.sources.tables import read_table, read_tables


def week_progress(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each account's current-week progress on the Cardio, Sauna, Flexibility and Strength goals.

    Returns four rows per account, including inactive accounts. The week filter has no upper bound, so
    future-dated activities caused by device clock skew still count.
    """
    return goals.week_progress(
        *read_tables(spark, data_dir, "accounts", "activities"), as_of
    )


def week_progress_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-goal completion ratios and total completion for every week with an activity.

    The ratios can exceed 1. Total completion caps each ratio first, so it reaches 1 only if all four goals
    are met.
    """
    return goals.compute_week_history(read_table(spark, data_dir, "activities"))


def week_pace(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Compare progress with the elapsed fraction of the account's local week and project it to the week's end.

    Shows, for example, whether two of three sessions by Friday is behind pace. Unknown time zones default to UTC.
    """
    return goals.compute_week_pace(
        *read_tables(spark, data_dir, "accounts", "activities"), now
    )


def goal_streaks(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the longest and current streaks of consecutive weeks in which each goal was met.

    Only completed weeks count, so a streak does not appear broken on Monday morning. Returns four rows per account.
    """
    return goal_trends.compute_streaks(
        *read_tables(spark, data_dir, "accounts", "activities"), as_of
    )


def goal_attainment_by_week(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, since: date = FIRST_DAY
) -> DataFrame:
    """Compute the weekly share of all accounts, including inactive ones, that started and met each goal.

    Shows whether the fixed targets are realistic. An account is included from the week it joined.
    """
    return goal_trends.compute_weekly_attainment(
        *read_tables(spark, data_dir, "accounts", "activities"), since, as_of
    )


def custom_goal_progress(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute current-week progress on user-defined goals, each with its own rule, measure and target.

    Returns one row per active goal with a supported measure. A rule either matches all activities, or includes
    or excludes them by name or type.
    """
    return own_goals.compute_user_goal_progress(
        *read_tables(spark, data_dir, "user_goals", "activities"), as_of
    )


def goals_by_status(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List each account's user-defined goals, numbered within their status: active, future or past.

    The numbering is stable, so the lists can be paginated. Active goals with an end date include the days
    remaining.
    """
    return own_goals.list_by_status(read_table(spark, data_dir, "user_goals"), as_of)


def late_activity_restatement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Store the weekly goal totals, restate them for late-arriving activities and return the restatements.

    Devices can sync weeks late. Returns one row per account, completed week and goal whose total increased
    because of activities synced after that week's last refresh.
    """
    store = get_output_store(spark, out_dir)
    activities = read_table(spark, data_dir, "activities")
    restatement.store_on_time_figures(activities, store, as_of)
    restatement.apply_late_rows(activities, store, as_of)
    return restatement.find_restated_figures(store.read(restatement.WEEKLY_FIGURES))
