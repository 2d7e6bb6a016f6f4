"""Helpers for building small input tables in tests."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from waypost.operators.zone_map import ZoneMap
from waypost.sources.events import EVENT_SCHEMA, FEED_SCHEMA, PAYLOAD_SCHEMA, flatten

_PLACE_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("id", "city", "lat", "lng")]
)
_RING_TYPE = pa.list_(pa.struct([("lat", pa.float64()), ("lon", pa.float64())]))

SCHEMAS = {
    "geo_events": to_arrow_schema(EVENT_SCHEMA),
    "geo_event_feed": to_arrow_schema(FEED_SCHEMA),
    "geo_cities": _PLACE_SCHEMA,
    "geo_localities": _PLACE_SCHEMA,
    "place_files": pa.schema([("file_name", pa.string()), ("content", pa.string())]),
    "city_timezones": pa.schema([("id", pa.string()), ("tz", pa.string())]),
    "timezone_areas": pa.schema(
        [("area_id", pa.int64()), ("tz", pa.string()), ("ring", _RING_TYPE)]
    ),
}

# Three fictional cities on the equator and their (lat, lon) coordinates.
ALBA = (0.0, 10.0)
BRAE = (0.0, 20.0)
CORA = (0.0, 30.0)
NULL_POSITION = (None, None)
CITIES = [
    ("1", "Alba", "0,0", "10,0"),
    ("2", "Brae", "0,0", "20,0"),
    ("3", "Cora", "0,0", "30,0"),
]


def day(number):
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return None if number is None else dt.date(2023, 12, 31) + dt.timedelta(days=number)


def event(event_type, on=1, at=ALBA, **payload):
    fields = {name: payload.pop(name, None) for name in PAYLOAD_SCHEMA.names}
    assert not payload, f"unknown fields: {payload}"
    return {
        "event": fields,
        "event_type": event_type,
        "date": day(on),
        "lat": at[0],
        "lon": at[1],
    }


def message(message_id, sender, on=1, at=ALBA, to=None, **payload):
    return event(
        "message",
        on,
        at,
        message_id=message_id,
        message_from=sender,
        message_to=to,
        **payload,
    )


def join(user_id, channel_id, on=1, at=ALBA):
    return event("subscription", on, at, user=user_id, subscription_channel=channel_id)


def make_deliveries(events):
    """Convert events to feed records with arrival times one hour apart."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
    return [
        {"feed_id": n, "arrived_at": start + dt.timedelta(hours=n), **row}
        for n, row in enumerate(events)
    ]


def make_nested_events_df(spark, events):
    return spark.createDataFrame(
        pa.Table.from_pylist(events, SCHEMAS["geo_events"]), EVENT_SCHEMA
    )


def make_events_df(spark, events):
    return flatten(make_nested_events_df(spark, events))


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so reading it does not require a Python worker."""
    spark_schema = spark.createDataFrame([], schema).schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_zone_map(spark):
    rows = [
        (zone_id, name, *position)
        for (zone_id, name, *_), position in zip(CITIES, (ALBA, BRAE, CORA))
    ]
    return ZoneMap(
        make_df(spark, rows, "id string, city string, lat double, lon double")
    )


def write_table(path, table_name, rows):
    schema = SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_dataset(data_dir, **tables):
    """Write all input tables as Parquet. Omitted tables are empty, except geo_cities, which defaults to CITIES."""
    tables.setdefault("geo_cities", CITIES)
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)
