"""Schemas, readers and schema validation for the event store and the feed of incoming events."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAYLOAD_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("message_from", LongType())
    .add("message_to", LongType())
    .add("datetime", StringType())
    .add("user", LongType())
    .add("subscription_channel", LongType())
    .add("message", StringType())
)

EVENT_SCHEMA = (
    StructType()
    .add("event", PAYLOAD_SCHEMA)
    .add("event_type", StringType())
    .add("date", DateType())
    .add("lat", DoubleType())
    .add("lon", DoubleType())
)

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("arrived_at", TimestampType()),
        *EVENT_SCHEMA,
    ]
)


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing from the input files or has a different type."""


def read_nested_events(spark: SparkSession, path: str) -> DataFrame:
    """Read nested events from Parquet files or from a Parquet directory partitioned by event_type."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path).selectExpr(*EVENT_SCHEMA.names)


def read_nested_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read nested feed records, each an event with its feed id and arrival time."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def flatten(nested: DataFrame) -> DataFrame:
    """Flatten the payload struct into top-level columns and add `actor`, the user who triggered the event.

    All plans expect this schema. Nested column pruning still limits scans to the fields that a plan uses.
    """
    other_columns = [name for name in nested.columns if name != "event"]
    return nested.selectExpr(
        "event.*", *other_columns, "coalesce(event.message_from, event.user) AS actor"
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read stored events and flatten them."""
    return flatten(read_nested_events(spark, path))


def fingerprint(prefix: str = "") -> Column:
    """Return a 128-bit hash of all of an event's columns and payload fields.

    It lets jobs compare events without shuffling message text: among a trillion distinct events,
    the probability of any collision is about 1e-15. Null equals null, NaN equals NaN and 0.0
    equals -0.0. `prefix` qualifies the payload fields: pass "event." for nested rows.
    """
    fields = [
        *[f"{prefix}`{name}`" for name in PAYLOAD_SCHEMA.names],
        "event_type",
        "date",
        "lat + 0D",
        "lon + 0D",
    ]
    # xxhash64 skips nulls, so also hash a bitmask of their positions.
    null_mask = " + ".join(
        f"if({field} IS NULL, {1 << index}, 0)" for index, field in enumerate(fields)
    )
    hash_args = ", ".join([null_mask, *fields])
    return F.expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def require_event_schema(spark: SparkSession, path: str) -> None:
    """Fail fast if the files at `path` do not match `EVENT_SCHEMA`. Extra columns are allowed."""
    require_schema(spark, path, EVENT_SCHEMA, "events")


def require_schema(
    spark: SparkSession, path: str, expected_schema: StructType, dataset_name: str
) -> None:
    """Raise `SchemaMismatch` if the Parquet files at `path` have a missing column or a type mismatch.

    A directory without files is treated as an empty table.
    """
    try:
        actual_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if mismatches := _find_schema_mismatches(expected_schema, actual_schema):
        raise SchemaMismatch(
            f"{path} does not hold {dataset_name}: {'; '.join(mismatches)}"
        )


def _find_schema_mismatches(
    expected_schema: StructType, actual_schema: StructType, prefix: str = ""
) -> list[str]:
    mismatches = []
    for field in expected_schema:
        name = prefix + field.name
        expected_type = field.dataType
        actual_type = (
            actual_schema[field.name].dataType
            if field.name in actual_schema.names
            else None
        )
        if actual_type is None:
            mismatches.append(f"{name} is missing")
        elif isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            mismatches += _find_schema_mismatches(
                expected_type, actual_type, f"{name}."
            )
        elif actual_type not in (expected_type, NullType()):
            mismatches.append(
                f"{name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    return mismatches
