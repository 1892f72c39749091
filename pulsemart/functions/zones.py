"""Conversion between local time and UTC that tolerates unknown time zone names."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# IANA names missing from the JVM's zone list, mapped to supported zones with the same rules.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


@cache
def _supported_zones() -> tuple[str, ...]:
    """Return the IANA time zones supported by Spark's JVM."""
    jvm = SparkSession.active()._jvm
    names = (
        jvm.java.time.ZoneId.getAvailableZoneIds().toString().strip("[]").split(", ")
    )
    return tuple(sorted(name for name in names if not name.startswith("SystemV/")))


def iana_zone(column: str) -> Column:
    """Resolve an exact IANA name to a time zone that Spark supports, returning null for any other value.

    Spark itself fails on unknown names and accepts offsets and abbreviations such as 'PST'.
    """
    alias_map = F.create_map(
        *[F.lit(zone) for pair in _ZONE_ALIASES.items() for zone in pair]
    )
    is_supported = F.expr(f"`{column}` IN {_supported_zones()}")
    return F.when(is_supported, F.col(column)).otherwise(
        F.try_element_at(alias_map, column)
    )


def to_utc(local_time: Column, zone: Column) -> Column:
    """Convert a local time to UTC. Times in a DST gap or overlap use the offset before the transition."""
    return F.convert_timezone(zone, F.lit("UTC"), local_time)


def to_local_time(utc_time: Column, zone: Column) -> Column:
    """Convert a UTC time to local time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_time)
