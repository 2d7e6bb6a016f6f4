"""Compare Spark results against DuckDB or pure Python reference results."""

import datetime as dt
import math

import duckdb
import pyarrow as pa

from tests.tables import SCHEMAS
from waypost.definitions import load_definition, with_common_ctes


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def query_rows(data_dir, query):
    """Run a query in DuckDB with the common CTEs and return its sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, with_common_ctes(query)))


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or an Arrow table as tuples, in a canonical order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(found, expected):
    found = sorted(found, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {found_row} of {len(found)} rows, expected {expected_row} of {len(expected)} rows"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_definition(result, name, data_dir):
    found = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, load_definition(name))
    assert _columns(found) == _columns(
        expected
    ), f"{_columns(found)} is not {_columns(expected)}"
    assert_same_rows(collect_sorted_rows(found), collect_sorted_rows(expected))


def great_circle_km(a, b):
    """Return the distance between (lat, lon) points using atan2, independently of the library's haversine."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    east = math.cos(lat_b) * math.sin(lon_b - lon_a)
    north = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_b - lon_a)
    cos_angle = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_b - lon_a)
    return 6371 * math.atan2(math.hypot(east, north), cos_angle)


def _columns(table):
    def format_type(arrow_type):
        if pa.types.is_timestamp(arrow_type):
            return "timestamp"
        return (
            f"list of {format_type(arrow_type.value_type)}"
            if pa.types.is_list(arrow_type)
            else str(arrow_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot reorder rows that differ in them."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else round(value, 7) for value in floats
    ]


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
