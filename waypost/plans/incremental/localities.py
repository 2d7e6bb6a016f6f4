"""Upsert incoming place files into the locality table."""

from pyspark.sql import DataFrame, SparkSession

from waypost.dataset import Dataset
from waypost.operators.changes import label_changes
from waypost.operators.extremes import max_per_key
from waypost.plans.ingest.place_files import select_invalid_records
from waypost.sources.places import parse_place_files
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import materialize, new_scratch_path, scratch_scope

_LOCALITY_SCHEMA = "id string, city string, lat double, lng double, source_file string"
_QUARANTINE_SCHEMA = "file_name string, line_no int, raw_line string, status string"


class LocalityStore:
    """The locality table under `root`, holding the latest valid record per id, and its quarantine table."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, f"{root}/localities", _LOCALITY_SCHEMA, ["id"])
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", _QUARANTINE_SCHEMA, ["file_name", "line_no"]
        )

    def start(self, places: DataFrame) -> None:
        """Initialize the table from valid places (id, city, lat, lon). No-op if already initialized."""
        columns = (
            "id",
            "nullif(trim(city), '') AS city",
            "lat",
            "lon AS lng",
            "string(NULL) AS source_file",
        )
        self.table.replace(0, places.selectExpr(*columns))

    @scratch_scope()
    def apply(self, place_files: DataFrame) -> None:
        """Upsert by id. Only a file whose name sorts later can replace a row, so order and replays do not matter."""
        records = materialize(parse_place_files(place_files), "place-records")
        self.quarantine.upsert(
            self.quarantine.next_version(), select_invalid_records(records)
        )
        latest = max_per_key(
            records.filter("status = 'ok'"),
            ["id"],
            ["file_name", "line_no", "city", "lat", "lng"],
        )
        updates = latest.join(
            self.table.read().select("id", "source_file"), "id", "left"
        ).filter("source_file IS NULL OR file_name > source_file")
        self.table.upsert(
            self.table.next_version(),
            updates.withColumn("source_file", updates.file_name),
        )


def upsert_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the place files and return the localities with each row's source file and change type."""
    dataset = Dataset(spark, data_dir)
    store = LocalityStore(spark, new_scratch_path(spark, "stored-localities"))
    store.start(dataset.localities())
    store.apply(dataset.place_files())
    return label_changes(
        store.table.read(), store.table.read(0), "id", ["city", "lat", "lng"]
    )
