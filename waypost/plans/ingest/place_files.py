"""Parse delivered place lists, given as a table with one row per raw CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.sources.places import parse_place_files, read_place_records
from waypost.storage.folders import overwrite
from waypost.storage.scratch import materialize, new_scratch_path


def validate_city_list(spark: SparkSession, cities_path: str) -> DataFrame:
    """Return every line of a CSV city list with its validation `status`. The marts use only the 'ok' rows."""
    radian_exprs = [
        f"if(status = 'ok', radians({name}), NULL) AS {name}_rad"
        for name in ("lat", "lng")
    ]
    return read_place_records(spark, cities_path).selectExpr(
        "id", "city", *radian_exprs, "status"
    )


def select_invalid_records(records: DataFrame) -> DataFrame:
    """Return the quarantine columns of the records whose status is not 'ok'."""
    return records.filter("status != 'ok'").select(
        "file_name", "line_no", "id", "city", "raw_line", "status"
    )


def write_places(
    place_files: DataFrame, places_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid records as a typed place table in radians, and quarantine invalid ones with their raw text.

    Returns the union of both outputs.
    """
    records = materialize(parse_place_files(place_files), "place-records")
    valid_records = records.filter("status = 'ok'").selectExpr(
        "file_name",
        "line_no",
        "id",
        "city",
        "radians(lat) AS lat_rad",
        "radians(lng) AS lng_rad",
    )
    places = overwrite(valid_records, places_path).withColumn("status", F.lit("ok"))
    quarantined = overwrite(select_invalid_records(records), quarantine_path)
    return places.unionByName(quarantined.drop("raw_line"), allowMissingColumns=True)


def load_place_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered CSV lines as typed places, with a validation status that tells the provider what to fix."""
    root = new_scratch_path(spark, "place-load")
    return write_places(
        Dataset(spark, data_dir).place_files(), f"{root}/places", f"{root}/quarantine"
    )


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid places in the locality list, with coordinates in radians."""
    places = Dataset(spark, data_dir).localities()
    return places.selectExpr(
        "id", "city", "radians(lat) AS lat_rad", "radians(lon) AS lng_rad"
    )
