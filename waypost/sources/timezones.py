"""Readers for city time zones and time zone boundary polygons.

Both readers add `known_tz`: the time zone if `tz` exactly matches an IANA name, otherwise null. Only
`known_tz` is safe for time conversion, because Spark fails on an unrecognised time zone name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# IANA names missing from the JVM's available zone ids, mapped to supported equivalents.
_TIMEZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def read_city_timezones(spark: SparkSession, path: str) -> DataFrame:
    """Read the time zone of each city as (id, tz, known_tz)."""
    return with_known_tz(spark.read.schema("id string, tz string").parquet(path))


def read_timezone_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per area as (area_id, tz, ring, known_tz). The ring's last vertex connects to its first."""
    schema = "area_id bigint, tz string, ring array<struct<lat: double, lon: double>>"
    return with_known_tz(spark.read.schema(schema).parquet(path))


def with_known_tz(df: DataFrame) -> DataFrame:
    """Add `known_tz` to a DataFrame that has a `tz` column."""
    zone_ids = getattr(df.sparkSession._jvm, "java.time.ZoneId").getAvailableZoneIds()
    tz_names = [
        name
        for name in zone_ids.toString().strip("[]").split(", ")
        if not name.startswith("SystemV/")
    ]
    is_supported = F.array_contains(
        F.split(F.lit(" ".join(tz_names)), " "), F.col("tz")
    )
    alias_sql = " ".join(
        f"WHEN '{alias}' THEN '{tz_name}'"
        for alias, tz_name in _TIMEZONE_ALIASES.items()
    )
    return df.withColumn(
        "known_tz",
        F.when(is_supported, F.col("tz")).otherwise(F.expr(f"CASE tz {alias_sql} END")),
    )
