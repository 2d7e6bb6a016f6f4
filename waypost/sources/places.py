"""Read and write place lists: the cities that define the zones, and the finer-grained localities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.functions.geo import is_valid_position, parse_degrees
from waypost.sources.events import SchemaMismatch, require_schema

# Dialect of the manually maintained CSV files: a header, semicolons, no quoting, decimal commas and CR line endings.
PLACE_FIELDS = ("id", "city", "lat", "lng")
FIELD_SEPARATOR = ";"
HEADER = FIELD_SEPARATOR.join(PLACE_FIELDS)
LINE_END = "\r"

# Decimal places for coordinates written to CSV, giving a precision of about 0.1 mm.
CSV_DECIMALS = 9

_RAW_SCHEMA = ", ".join(f"{name} string" for name in PLACE_FIELDS)
_LINE_END_PATTERN = r"\r\n|\r|\n"

_STATUS_SQL = """CASE
    WHEN NOT is_complete THEN 'field_count'
    WHEN id IS NULL THEN 'no_id'
    WHEN lat IS NULL OR lng IS NULL THEN 'bad_number'
    WHEN NOT in_range THEN 'out_of_range'
    ELSE 'ok'
END"""


def parse_place_files(place_files: DataFrame) -> DataFrame:
    """Parse CSV files (file_name, content) into records: file_name, line_no, raw_line, id, city, lat, lng, status.

    The header and empty lines are skipped but count toward `line_no`. The status is 'ok' or the first
    validation error. Lines are rebalanced before parsing, so one large file does not cause a straggler task.
    """
    lines = place_files.select(
        "file_name",
        F.posexplode(F.split("content", _LINE_END_PATTERN)).alias("index", "raw_line"),
    )
    field_exprs = [
        f"if(is_complete, nullif(trim(get(fields, {index})), ''), NULL) AS {name}"
        for index, name in enumerate(PLACE_FIELDS)
    ]
    return (
        lines.filter("index > 0 AND raw_line != ''")
        .hint("rebalance")
        .selectExpr("*", f"split(raw_line, '{FIELD_SEPARATOR}') AS fields")
        .selectExpr("*", f"size(fields) = {len(PLACE_FIELDS)} AS is_complete")
        .selectExpr("*", *field_exprs)
        .withColumns({"lat": parse_degrees("lat"), "lng": parse_degrees("lng")})
        .withColumn("in_range", is_valid_position("lat", "lng"))
        .selectExpr(
            "file_name",
            "index + 1 AS line_no",
            "raw_line",
            *PLACE_FIELDS,
            f"{_STATUS_SQL} AS status",
        )
    )


def read_place_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with `parse_place_files`. Raise `SchemaMismatch` on an unexpected header."""
    raw_files = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_name", "value AS content"
    )
    first_line = F.regexp_extract("content", r"\A\ufeff?([^\r\n]{0,200})", 1)
    headers = raw_files.select(
        "file_name", F.lower(F.replace(first_line, F.lit(" "))).alias("header")
    )
    if mismatch := headers.filter(F.col("header") != HEADER).first():
        raise SchemaMismatch(
            f"{mismatch.file_name} starts with {mismatch.header!r}, not with {HEADER!r}"
        )
    return parse_place_files(raw_files)


def select_valid_places(raw_places: DataFrame) -> DataFrame:
    """Return the places with an id and valid coordinates, as (id, city, lat, lon) in degrees."""
    parsed = raw_places.select(
        "id",
        "city",
        parse_degrees("lat").alias("lat"),
        parse_degrees("lng").alias("lon"),
    )
    return parsed.filter("id IS NOT NULL").filter(is_valid_position())


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid places from a Parquet or CSV place list.

    Malformed records are skipped, but a file with the wrong schema or header raises `SchemaMismatch`.
    """
    parquet_df = spark.read.schema(_RAW_SCHEMA).parquet(path)
    if path.rstrip("/").endswith(".parquet") or any(
        name.endswith(".parquet") for name in parquet_df.inputFiles()
    ):
        require_schema(spark, path, StructType.fromDDL(_RAW_SCHEMA), "places")
        return select_valid_places(parquet_df)
    return (
        read_place_records(spark, path)
        .filter("status = 'ok'")
        .selectExpr("id", "city", "lat", "lng AS lon")
    )


def write_places_csv(places: DataFrame, path: str) -> None:
    """Write (id, city, lat, lon) as a directory of CSV files in the dialect that `read_places` expects.

    The dialect has no quoting, so semicolons in names are replaced with commas and line breaks with spaces.
    """
    formatted = places.selectExpr(
        "string(id) AS id",
        rf"translate(city, '{FIELD_SEPARATOR}\r\n', ',  ') AS city",
        f"replace(format_string('%.{CSV_DECIMALS}f', lat), '.', ',') AS lat",
        f"replace(format_string('%.{CSV_DECIMALS}f', lon), '.', ',') AS lng",
    )
    writer = formatted.write.options(
        sep=FIELD_SEPARATOR, lineSep=LINE_END, escapeQuotes=False, emptyValue=""
    )
    writer.csv(path, mode="overwrite", header=True)
