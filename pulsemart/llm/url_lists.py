"""Point-in-time matching of URL captures against the blocklists and allowlists in effect at fetch time.

Timestamped entries are converted to validity intervals. Each capture is exploded into its candidate
patterns and joined to the intervals that contain its fetch time. Only DataFrame operations are used, and
no list is broadcast: patterns with many captures are salted, and long histories are partitioned by time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.frames import (
    MAX_HOT_KEYS,
    salted_join,
    staged,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)

# Entry actions in ascending order of precedence, used to break ties.
ACTIONS = ("remove", "allow", "block")
# Target number of entries per period when partitioning a pattern's history by time.
PERIOD_ENTRIES = 256

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"
# Sentinel in epoch microseconds that sorts before every timestamp.
_MIN_TIME_MICROS = -(2**62)


def build_validity_intervals(
    entries: DataFrame, period_entries: int = PERIOD_ENTRIES
) -> DataFrame:
    """Build validity intervals from entries (list_name, pattern, action, effective_at, and optionally expires_at).

    Returns ``list_name``, the normalized ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive); null
    means unbounded. An entry is valid until it expires or is superseded by a later entry for the same list and
    pattern; ``remove`` only closes the previous interval.

    An entry with a null ``effective_at`` has no lower bound. Ties on time are broken by ``ACTIONS`` precedence, then
    by the latest expiry. Entries without a host, or with an unknown or null action, are ignored.
    """
    changes = _normalize_changes(entries)
    return _build_intervals(
        changes, _find_long_histories(changes, period_entries)
    ).drop("since", "until")


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    period_entries: int = PERIOD_ENTRIES,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the best-matching ``build_validity_intervals`` row (nulls if none) to each capture.

    A pattern is a host with an optional path. It matches that host and its subdomains, and that path and its
    subpaths. Scheme, user, port, query, fragment and host case are ignored. Active entries are ranked by most
    host labels, then longest path, then block over allow, then list name in descending order.

    A capture with a null or empty URL or a null time matches nothing and is not blocked. Duplicate captures are
    preserved, duplicate entries count once, and either table may be empty. Other columns pass through, except that
    output columns overwrite input columns of the same name.
    """
    changes = _normalize_changes(entries)
    long_histories = _find_long_histories(changes, period_entries)
    intervals = _build_intervals(changes, long_histories).join(
        long_histories, "pattern", "left"
    )
    last_period = _get_period_index(
        F.coalesce(F.col("until") - 1, F.lit(-_MIN_TIME_MICROS))
    )
    intervals = intervals.withColumn(
        "period", F.explode(F.sequence(_get_period_index(F.col("since")), last_period))
    )

    capture_key = F.struct(
        F.col(url_column).alias("url"), _to_micros(F.col(time_column)).alias("at")
    )
    candidates = _build_candidate_patterns(
        captures.select(capture_key.alias("capture")), changes
    ).join(long_histories, "pattern", "left")
    candidates = candidates.select(
        "capture", "pattern", _get_period_index(F.col("capture.at")).alias("period")
    )
    active_matches = salted_join(candidates, intervals, ["pattern", "period"]).filter(
        "since <= capture.at AND (until IS NULL OR capture.at < until)"
    )

    labels, segments = _split_host_and_path(F.col("pattern"))
    entry = F.struct("list_name", "pattern", "action", "valid_from", "valid_to").alias(
        "entry"
    )
    best_match = F.max(
        F.struct(F.size(labels), F.size(segments), F.col("action") == "block", entry)
    )["entry"]
    entry_column = unique_column_name(captures, "_entry")
    joined = with_lookup(
        captures,
        capture_key,
        active_matches.groupBy("capture").agg(best_match),
        entry_column,
    )
    return with_struct_fields(
        joined.withColumn("blocked", F.col(entry_column)["action"].eqNullSafe("block")),
        F.col(entry_column),
    ).drop(entry_column)


def _to_micros(timestamp: Column) -> Column:
    return F.unix_micros(timestamp.try_cast("timestamp"))


def _split_host_and_path(url: Column) -> tuple[Column, Column]:
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.regexp_extract_all(host, F.lit(r"[^.*]+"), 0), F.regexp_extract_all(
        path, F.lit("[^/]+"), 0
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _normalize_changes(entries: DataFrame) -> DataFrame:
    """Normalize the entries and deduplicate them to one row per list, pattern and effective time."""
    labels, segments = _split_host_and_path(F.col("pattern"))
    expiry = (
        _to_micros(F.col("expires_at"))
        if "expires_at" in entries.columns
        else F.lit(None).cast("bigint")
    )
    changes = entries.filter(F.size(labels) > 0).select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        F.coalesce(_to_micros(F.col("effective_at")), F.lit(_MIN_TIME_MICROS)).alias(
            "since"
        ),
        F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action"))).alias(
            "strength"
        ),
        expiry.alias("expiry"),
    )
    highest_precedence = F.max(
        F.struct("strength", F.isnull("expiry"), "expiry")
    ).alias("strongest")
    changes = (
        changes.filter("strength > 0")
        .groupBy("list_name", "pattern", "since")
        .agg(highest_precedence)
    )
    action = F.element_at(
        F.lit(list(ACTIONS)), F.col("strongest.strength").cast("int")
    ).alias("action")
    return staged(
        changes.select("list_name", "pattern", "since", action, "strongest.expiry"),
        "list-changes",
    )


def _find_long_histories(changes: DataFrame, period_entries: int) -> DataFrame:
    """Partition the histories of the most frequently changed patterns into equal-``width`` periods from ``origin``."""
    dated_by_pattern = changes.filter(F.col("since") > _MIN_TIME_MICROS).groupBy(
        "pattern"
    )
    time_ranges = dated_by_pattern.agg(
        F.ceil(F.count("*") / period_entries).alias("periods"),
        F.min("since").alias("origin"),
        F.max("since").alias("end"),
    )
    longest = (
        time_ranges.filter("periods > 1")
        .orderBy(F.desc("periods"), "pattern")
        .limit(MAX_HOT_KEYS)
    )
    return F.broadcast(
        longest.selectExpr(
            "pattern", "periods", "origin", "(end - origin) DIV periods + 1 AS width"
        )
    )


def _get_period_index(time_micros: Column) -> Column:
    """Return the index of the period containing ``time_micros``, or 0 if the pattern's history is not partitioned."""
    index = F.call_function("div", time_micros - F.col("origin"), F.col("width"))
    return F.greatest(F.lit(0), F.least(index, F.col("periods") - 1))


def _build_intervals(changes: DataFrame, long_histories: DataFrame) -> DataFrame:
    """Close each entry's interval at its expiry or the next change, whichever comes first.

    For the last entry of a period, the next change is the first one in the next non-empty period.
    """
    with_periods = changes.join(long_histories, "pattern", "left").withColumns(
        {
            "history": F.struct("list_name", "pattern"),
            "period": _get_period_index(F.col("since")),
        }
    )
    next_period_change = F.lead(F.min("since")).over(
        Window.partitionBy("history").orderBy("period")
    )
    with_periods = with_periods.join(
        with_periods.groupBy("history", "period").agg(
            next_period_change.alias("resumes")
        ),
        ["history", "period"],
    )
    next_change = F.coalesce(
        F.lead("since").over(Window.partitionBy("history", "period").orderBy("since")),
        "resumes",
    )
    intervals = with_periods.withColumn("until", F.least(next_change, F.col("expiry")))
    return intervals.filter(
        "action != 'remove' AND (until IS NULL OR since < until)"
    ).select(
        "list_name",
        "pattern",
        "action",
        F.timestamp_micros(F.nullif(F.col("since"), F.lit(_MIN_TIME_MICROS))).alias(
            "valid_from"
        ),
        F.timestamp_micros("until").alias("valid_to"),
        "since",
        "until",
    )


def _build_candidate_patterns(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Explode each distinct capture into the patterns that could match it, within the depths used by the lists."""
    depths = [F.size(parts) for parts in _split_host_and_path(F.col("pattern"))]
    min_labels, max_labels, max_segments = (
        n or 0 for n in changes.agg(F.min(depths[0]), *map(F.max, depths)).first()
    )
    labels, segments = _split_host_and_path(F.col("capture.url"))
    parsed = (
        captures.filter("capture.at IS NOT NULL")
        .distinct()
        .withColumns({"labels": labels, "segments": segments})
    )
    parsed = staged(parsed, "captures").filter(F.size("labels") >= max(min_labels, 1))
    n_labels = F.explode(
        F.sequence(F.lit(min_labels), F.least(F.size("labels"), F.lit(max_labels)))
    )
    n_segments = F.explode(
        F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_segments)))
    )
    host_suffix = F.slice(
        "labels", F.size("labels") - F.col("n_labels") + 1, "n_labels"
    )
    exploded = parsed.withColumn("n_labels", n_labels).withColumn(
        "n_segments", n_segments
    )
    return exploded.select(
        "capture",
        _build_pattern(host_suffix, F.slice("segments", 1, "n_segments")).alias(
            "pattern"
        ),
    )
