"""Date-keyed JSON dumps: one object per dump, with a key ``<family>_<yyyy-MM-dd>`` per entry.

Dumps can overlap and conflict. For each family and day, the latest dump with a non-null entry takes precedence.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.functions.dates import (
    epoch_seconds,
    from_epoch_millis,
    parse_date,
    parse_time,
)
from pulsemart.functions.json_text import (
    variant_to_map,
    compact_array,
    parse_if_valid,
    parse_variant,
    cast_variant,
)
from pulsemart.functions.numbers import round_half_away
from pulsemart.functions.reuse import evaluate_once
from pulsemart.operators.rows import get_latest_per_key, with_column_evaluated_once
from pulsemart.sources.payloads import (
    BODY_COMP_FIELDS,
    FITNESS_AGE_FIELDS,
    FITNESS_COMPONENT_FIELDS,
    FITNESS_POTENTIAL_FIELDS,
)

BODY_COMP = "body_comp"
FITNESS_AGE = "fitness_age"
DUMP_ORDER = ["dumped_at", "dump_id"]

# Maps each scale sample field to the column name of its daily mean.
SAMPLE_MEANS = {
    "weight": "avg_weight_g",
    "bmi": "avg_bmi",
    "bodyFat": "avg_body_fat",
    "bodyWater": "avg_body_water",
    "boneMass": "avg_bone_mass_g",
    "muscleMass": "avg_muscle_mass_g",
}

_DATE_SUFFIX_LENGTH = len("_yyyy-MM-dd")


def explode_dumps(dumps: DataFrame) -> DataFrame:
    """Explode dumps into one row per key, across all families, with ``entry`` as a JSON string.

    ``problem`` flags invalid data: a key that lacks a family or a valid date, or an entire dump
    that is not a JSON object. Null entries are dropped.
    """

    def to_json_entries(raw_entries: Column) -> Column:
        # When parsed as strings, objects remain JSON but string values lose their quotes. If any string
        # starts with a brace, only variant parsing can distinguish it from an object.
        all_start_with_brace = F.forall(
            F.map_values(raw_entries), lambda text: text.isNull() | text.startswith("{")
        )
        only_objects = all_start_with_brace & ~F.col("body").rlike(r'"(\{|\\u007[bB])')
        return F.when(
            ~only_objects, _transform_entries(parse_variant(F.col("body")), F.to_json)
        ).otherwise(raw_entries)

    problem = F.when(F.col("is_unreadable"), "unreadable_dump").when(
        F.col("key").isNotNull() & F.col("entry_date").isNull(), "unusable_key"
    )
    entries = evaluate_once(
        parse_if_valid(F.col("body"), "map<string,string>")["value"], to_json_entries
    )
    return (
        with_column_evaluated_once(dumps, "entries", entries)
        .withColumn("is_unreadable", F.col("entries").isNull())
        .select(
            "user_id",
            *DUMP_ORDER,
            "is_unreadable",
            F.explode_outer("entries").alias("key", "entry"),
        )
        .withColumns(_parse_family_and_date())
        .withColumn("problem", problem)
        .filter(F.col("entry").isNotNull() | F.col("problem").isNotNull())
        .drop("is_unreadable")
    )


def get_latest_entries(exploded_dumps: DataFrame) -> DataFrame:
    """Return the latest valid entry per account, family and day. Expects deduplicated, exploded dumps."""
    key = ["user_id", "family", "entry_date"]
    valid_entries = exploded_dumps.filter(F.col("problem").isNull()).select(
        *key, *DUMP_ORDER, "entry"
    )
    return get_latest_per_key(
        valid_entries, key, DUMP_ORDER, F.count("*").alias("dump_count")
    ).select(
        *key,
        "dump_id",
        "dump_count",
        F.coalesce(F.sort_array(F.json_object_keys("entry")), F.array()).alias(
            "field_names"
        ),
        F.col("entry").alias("payload"),
    )


def parse_family_entries(dumps: DataFrame, fields: str, *families: str) -> DataFrame:
    """Return all versions of the valid entries for ``families``, with ``fields`` parsed into ``entry``."""
    schema = f"struct<{fields}>"

    def parse_entry(entry: Column) -> Column:
        return F.coalesce(cast_variant(entry, schema), F.from_json(F.lit("{}"), schema))

    parsed = parse_if_valid(
        F.col("body"),
        f"map<string,{schema}>",
        lambda dump: _transform_entries(dump, parse_entry),
    )
    return (
        dumps.select(
            "user_id", *DUMP_ORDER, F.explode(parsed["value"]).alias("key", "entry")
        )
        .withColumns(_parse_family_and_date())
        .filter(
            F.col("entry").isNotNull()
            & F.col("family").isin(*families)
            & F.col("entry_date").isNotNull()
        )
    )


def compute_sample_mean(samples: Column, field: str) -> Column:
    """Return the mean of a field's non-null values across scale samples, or null if there are none."""
    values = F.array_compact(samples[field])
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value),
        F.array_size(values),
    )


def youth_bonus(fitness_age_entry: Column) -> Column:
    """Return chronological age minus fitness age, in years."""
    return fitness_age_entry["chronologicalAge"] - fitness_age_entry["fitnessAge"]


def compute_body_composition(dumps: DataFrame) -> DataFrame:
    """Compute daily means of the scale samples. Days with no samples are retained."""
    samples = F.col("entry.dateWeightList")
    return _get_daily_entries(dumps, BODY_COMP, BODY_COMP_FIELDS).select(
        "user_id",
        "entry_date",
        F.size(compact_array(samples)).alias("sample_count"),
        *[
            compute_sample_mean(samples, field).alias(name)
            for field, name in SAMPLE_MEANS.items()
        ],
        from_epoch_millis(F.array_max(samples["timestampGMT"])).alias("last_sample_at"),
    )


def fitness_age_history(dumps: DataFrame) -> DataFrame:
    """Return each day's fitness age alongside the value from the previous snapshot.

    The service recalculates only occasionally, so days with the same ``last_updated`` form one
    snapshot, whose value comes from its latest day. Each window partition has one row per calendar day.
    """
    daily_ages = _get_daily_entries(dumps, FITNESS_AGE, FITNESS_AGE_FIELDS).select(
        "user_id",
        "entry_date",
        F.col("entry.chronologicalAge").alias("chronological_age"),
        F.col("entry.fitnessAge").alias("fitness_age"),
        youth_bonus(F.col("entry")).alias("youth_bonus"),
        parse_time(F.col("entry.lastUpdated")).alias("last_updated"),
    )
    updated_micros = (epoch_seconds(F.col("last_updated")) * 1_000_000).cast("bigint")
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy(updated_micros)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    snapshot_day = F.when(
        F.col("last_updated").isNotNull(),
        F.struct("last_updated", "entry_date", "fitness_age"),
    )
    return daily_ages.withColumn(
        "previous_fitness_age",
        F.max(snapshot_day).over(preceding_window)["fitness_age"],
    )


def extract_fitness_age_components(dumps: DataFrame) -> DataFrame:
    """Return each day's fitness age components, with the number of days since each was measured."""
    return (
        _get_daily_entries(dumps, FITNESS_AGE, FITNESS_COMPONENT_FIELDS)
        .select(
            "user_id",
            "entry_date",
            F.explode("entry.components").alias("component", "part"),
        )
        .filter(F.col("part").isNotNull())
        .select(
            "user_id",
            "entry_date",
            "component",
            F.col("part.value").alias("component_value"),
            F.col("part.targetValue").alias("target_value"),
            F.col("part.potentialAge").alias("potential_age"),
            F.col("part.priority").alias("priority"),
            F.col("part.stale").alias("is_stale"),
            parse_date(F.col("part.lastMeasurementDate")).alias("measured_on"),
        )
        .withColumn("days_since_measured", F.datediff("entry_date", "measured_on"))
    )


def fitness_age_potential(dumps: DataFrame) -> DataFrame:
    """Compute each account's latest gap to its achievable fitness age, the gap's change, and the top-priority component.

    Entries missing either age are ignored. The lowest priority value ranks first, with ties broken by name.
    """
    age = F.col("entry.fitnessAge")
    achievable_age = F.col("entry.achievableFitnessAge")
    gap = age - achievable_age
    entries = _get_daily_entries(dumps, FITNESS_AGE, FITNESS_POTENTIAL_FIELDS).filter(
        gap.isNotNull()
    )
    baseline_aggs = [
        F.min("entry_date").alias("first_entry_date"),
        F.min_by(gap, "entry_date").alias("first_gap"),
    ]

    def build_sort_key(component: Column) -> Column:
        priority = component["value"]["priority"]
        return F.when(
            priority.isNotNull(),
            F.struct(
                priority,
                component["key"].alias("name"),
                component["value"].alias("part"),
            ),
        )

    return (
        get_latest_per_key(entries, ["user_id"], ["entry_date"], *baseline_aggs)
        .withColumn(
            "focus",
            F.array_min(F.transform(F.map_entries("entry.components"), build_sort_key)),
        )
        .select(
            "user_id",
            "entry_date",
            age.alias("fitness_age"),
            achievable_age.alias("achievable_age"),
            round_half_away(gap, 4).alias("gap_years"),
            "first_entry_date",
            round_half_away(gap - F.col("first_gap"), 4).alias("gap_change"),
            F.col("focus.name").alias("focus_component"),
            F.col("focus.part.value").alias("focus_value"),
            F.col("focus.part.targetValue").alias("focus_target"),
            round_half_away(age - F.col("focus.part.potentialAge"), 4).alias(
                "focus_gain_years"
            ),
        )
    )


def _get_daily_entries(dumps: DataFrame, family: str, fields: str) -> DataFrame:
    """Return the latest entry per account and day. Only ``fields`` are parsed and shuffled."""
    versions = parse_family_entries(dumps, fields, family).select(
        "user_id", "entry_date", *DUMP_ORDER, "entry"
    )
    return get_latest_per_key(versions, ["user_id", "entry_date"], DUMP_ORDER)


def _transform_entries(
    dump: Column, transform_fn: Callable[[Column], Column]
) -> Column:
    return F.transform_values(
        variant_to_map(dump),
        lambda _, entry: F.when(~F.is_variant_null(entry), transform_fn(entry)),
    )


def _parse_family_and_date() -> dict[str, Column]:
    family = F.left("key", F.length("key") - _DATE_SUFFIX_LENGTH)
    return {
        "family": family,
        "entry_date": F.when(
            family != "", parse_date(F.substring_index("key", "_", -1))
        ),
    }
