"""Plans that ingest activity pages, API responses and date-keyed health dumps into their target tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulsemart.jobs import ingest, sync
from pulsemart.operators import dumps
from pulsemart.operators.daily_rows import CALL_FIELDS, DAY_KEY
from pulsemart.plans.defaults import NOW, get_output_store
from pulsemart.sources.tables import read_table, read_tables


def activities_from_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON pages into one typed row per activity and quarantine invalid records.

    An activity can be fetched many times and edited between fetches. Deduplication keeps the latest version
    as a whole and never mixes fields from different versions.
    """
    store = get_output_store(spark, out_dir)
    ingest.ingest_pages(read_table(spark, data_dir, "activity_pages"), store)
    return store.read(ingest.FETCHED_ACTIVITIES)


def activities_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched pages into the activity store and return the merge outcome for each activity.

    A page fetched before the stored row was synced must not overwrite later edits, and is marked 'stale'.
    The first run seeds the store from the activity table.
    """
    store = get_output_store(spark, out_dir)
    sync.seed(store, sync.ACTIVITIES, read_table(spark, data_dir, "activities"))
    sync.merge_pages(read_table(spark, data_dir, "activity_pages"), store)
    columns = [
        "user_id",
        "start_time",
        "activity_name",
        "activity_type",
        "duration_min",
        "vigorous_intensity_minutes",
    ]
    return store.read(sync.ACTIVITIES).select(
        "activity_id", *columns, "synced_at", "outcome"
    )


def daily_stats_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the wide daily table from five endpoints and two families of dump entries.

    This produces the input rows for the KPIs. A column is null if its source has no response.
    """
    store = get_output_store(spark, out_dir)
    ingest.assemble_daily_table(
        *read_tables(spark, data_dir, "api_calls", "health_dumps"), store
    )
    return store.read(ingest.ASSEMBLED_DAYS)


def daily_stats_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newer API responses into the daily store field by field and return the merge outcome for each day.

    A day's sleep score can arrive hours after its steps, so a null never overwrites an existing value. The first
    run seeds the store from the daily table.
    """
    store = get_output_store(spark, out_dir)
    sync.seed(store, sync.DAILY_STATS, read_table(spark, data_dir, "daily_stats"))
    sync.merge_responses(read_table(spark, data_dir, "api_calls"), store)
    return store.read(sync.DAILY_STATS).select(
        *DAY_KEY, *CALL_FIELDS, "synced_at", "outcome"
    )


def sync_end_to_end(
    spark: SparkSession, data_dir: str, now: datetime = NOW, out_dir: str | None = None
) -> DataFrame:
    """Update both stores, export them to staging folders, load the exports and publish, all in one commit.

    Runs the full pipeline from raw API responses to the dashboard. Returns one row per published entry, with
    control totals for the account's loaded rows.
    """
    store = get_output_store(spark, out_dir)
    tables = read_tables(
        spark, data_dir, "activities", "activity_pages", "daily_stats", "api_calls"
    )
    sync.sync_to_dashboard(*tables, store, now)
    return sync.get_synced_entries(store.snapshot())


def dump_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode the dumps into one row per family and day and quarantine invalid records.

    Entries are stored as raw JSON, so families with no consumer yet are also retained; ``field_names`` lists
    their fields.
    """
    store = get_output_store(spark, out_dir)
    ingest.ingest_dumps(read_table(spark, data_dir, "health_dumps"), store)
    return store.read(ingest.DUMP_ENTRIES)


def body_composition_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of weight, body fat and other scale readings.

    A day with no weigh-ins keeps its row, with zero samples and null means.
    """
    return dumps.compute_body_composition(read_table(spark, data_dir, "health_dumps"))


def fitness_age_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fitness age and youth bonus, with the value before the last recalculation.

    A result repeats daily until the next recalculation, so a one-day lag rarely gives the previous result.
    """
    return dumps.fitness_age_history(read_table(spark, data_dir, "health_dumps"))


def fitness_age_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components of each day's fitness age and the age of each underlying measurement.

    The service carries old measurements forward, so this identifies the stale ones. Returns one row per
    account, day and component.
    """
    return dumps.extract_fitness_age_components(
        read_table(spark, data_dir, "health_dumps")
    )


def fitness_age_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's gap to its achievable fitness age and the top-priority component to improve.

    Returns one row per account that has both ages. A negative ``gap_change`` means the gap has narrowed since
    the account's first entry.
    """
    return dumps.fitness_age_potential(read_table(spark, data_dir, "health_dumps"))
