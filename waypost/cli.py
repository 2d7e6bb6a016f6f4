"""Run Waypost's jobs from the command line."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from waypost.operators.zone_map import ZoneMap
from waypost.plans.incremental.event_store import merge_deliveries
from waypost.plans.incremental.retention import purge_store
from waypost.plans.incremental.user_mart import IncrementalUserMart
from waypost.plans.incremental.zone_mart import IncrementalZoneMart
from waypost.plans.ingest.flat_layer import write_flat_layer
from waypost.plans.ingest.place_files import select_invalid_records
from waypost.plans.ingest.staging import SAMPLE_FRACTION, stage_events
from waypost.plans.marts.audit import audit_marts
from waypost.plans.marts.friends import write_friend_mart
from waypost.plans.marts.refresh import refresh
from waypost.plans.marts.users import write_user_mart
from waypost.plans.marts.zones import write_zone_mart
from waypost.queries import QUERIES
from waypost.session import build_session
from waypost.sources.events import read_events, read_nested_events
from waypost.sources.feed import read_feed_stream
from waypost.sources.places import read_place_records, read_places
from waypost.streaming.social import JoinSuggestions, ReactionReach
from waypost.streaming.users import LastLocations, TravelLogs, UserSessions
from waypost.streaming.zones import ZoneCounts, ZoneEventIngest

_STORED_MARTS = {"users": IncrementalUserMart, "zones": IncrementalZoneMart}

_ZONED_STREAMS = {
    "zone-events": ZoneEventIngest,
    "zone-counts": ZoneCounts,
    "last-locations": LastLocations,
    "travel-logs": TravelLogs,
    "sessions": UserSessions,
}

_ARGUMENT_HELP = {
    "events_path": "Parquet events, flat files or a folder partitioned by event_type",
    "cities_path": "the city list, as CSV or Parquet",
    "output_path": "the folder to write",
    "root": "the folder under which the job keeps its tables",
    "source_path": "Parquet events to draw from",
    "target_path": "a folder that does not exist yet",
    "layer_path": "the folder for sound events",
    "quarantine_path": "the folder for faulty events",
    "store_path": "the event store, a Parquet folder partitioned by event_type",
    "deliveries_path": "Parquet files with new or late events",
    "landing_path": "the folder in which the feed's Parquet files appear",
    "data_dir": "the folder that holds the input tables as <name>.parquet",
}


def _merge(spark: SparkSession, store_path: str, deliveries_path: str) -> None:
    merge_deliveries(store_path, read_nested_events(spark, deliveries_path))


def _run_purge(
    spark: SparkSession,
    store_path: str,
    deliveries_path: str,
    target_path: str,
    cutoff: dt.date,
) -> None:
    purge_store(spark, store_path, deliveries_path, target_path, cutoff).groupBy(
        "event_type"
    ).sum().show()
    print(
        f"{store_path} still holds the erased values. Delete it once its readers use {target_path}."
    )


def _run_update(
    spark: SparkSession,
    mart: str,
    events_path: str,
    deliveries_path: str,
    cities_path: str,
    root: str,
    snapshot: str | None,
) -> None:
    incremental_mart = _STORED_MARTS[mart](
        spark, root, ZoneMap(read_places(spark, cities_path))
    )
    incremental_mart.start(read_events(spark, events_path))
    incremental_mart.apply(read_events(spark, deliveries_path))
    if snapshot:
        incremental_mart.read().write.parquet(snapshot)


def _run_stream(
    spark: SparkSession,
    job: str,
    landing_path: str,
    root: str,
    cities: str | None,
    events: str | None,
    files_per_batch: int,
    every: str | None,
) -> None:
    if job == "reaction-reach":
        stream_job = ReactionReach(spark, root)
    elif job == "join-suggestions":
        stream_job = JoinSuggestions(
            spark, root, read_events(spark, _require_option(events, "--events"))
        )
    else:
        stream_job = _ZONED_STREAMS[job](
            spark,
            root,
            ZoneMap(read_places(spark, _require_option(cities, "--cities"))),
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    stream_job.start(
        read_feed_stream(spark, landing_path, files_per_batch), **trigger
    ).awaitTermination()


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _run_refresh(
    spark: SparkSession, events_path: str, cities_path: str, root: str
) -> None:
    refresh(spark, events_path, cities_path, root).show()


def _show_bad_city_records(spark: SparkSession, cities_path: str) -> None:
    select_invalid_records(read_place_records(spark, cities_path)).orderBy(
        "file_name", "line_no"
    ).show(1_000, truncate=False)


def _run_audit(spark: SparkSession, root: str) -> None:
    failed_checks = audit_marts(spark, root).filter("violations > 0").collect()
    if failed_checks:
        raise SystemExit(
            "\n".join(
                f"{row.mart}: {row.rule} is broken {row.violations} times"
                for row in failed_checks
            )
        )


def _require_option(value: str | None, option: str) -> str:
    if value is None:
        raise SystemExit(f"This stream needs {option}.")
    return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waypost", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may repeat",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        command: str,
        handler: Callable | None,
        summary: str,
        *path_args: str,
        **choices: Sequence[str],
    ):
        subparser = subparsers.add_parser(command, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for name, values in choices.items():
            subparser.add_argument(
                name, choices=values, metavar=name, help=f"one of: {', '.join(values)}"
            )
        for name in path_args:
            subparser.add_argument(name, help=_ARGUMENT_HELP[name])
        return subparser

    input_args = ("events_path", "cities_path")
    for name, job in (
        ("user", write_user_mart),
        ("zone", write_zone_mart),
        ("friend", write_friend_mart),
    ):
        mart = add_command(
            f"{name}-mart",
            job,
            f"overwrite the {name} mart",
            *input_args,
            "output_path",
        )
        mart.add_argument(
            "--file-count",
            type=int,
            help="write this many files, or more if they would be too large",
        )
        mart.add_argument("--target-bytes", type=int, help="the size of file to aim at")
    add_command(
        "cities",
        _show_bad_city_records,
        "show the lines of a CSV city list that the marts cannot use",
        "cities_path",
    )
    add_command(
        "refresh",
        _run_refresh,
        "overwrite all three marts, going on after a stop",
        *input_args,
        "root",
    )
    add_command(
        "audit",
        _run_audit,
        "check the written marts, and fail if they break a rule",
        "root",
    )

    stage = add_command(
        "stage",
        stage_events,
        "stage a random sample of the events",
        "source_path",
        "target_path",
    )
    stage.add_argument(
        "--fraction", type=float, default=SAMPLE_FRACTION, help="default: %(default)s"
    )
    stage.add_argument("--seed", type=int, help="makes the sample repeatable")
    add_command(
        "flatten",
        write_flat_layer,
        "write the validated flat layer",
        "events_path",
        "layer_path",
        "quarantine_path",
    )
    add_command(
        "merge",
        _merge,
        "add deliveries to the event store, each once",
        "store_path",
        "deliveries_path",
    )
    summary = "write the event store anew, without its dormant users"
    purge = add_command(
        "purge", _run_purge, summary, "store_path", "deliveries_path", "target_path"
    )
    purge.add_argument(
        "--cutoff",
        type=dt.date.fromisoformat,
        required=True,
        help="users active since this day stay",
    )
    summary = "apply deliveries to a stored mart, first building it from the events if it is missing"
    path_args = ("events_path", "deliveries_path", "cities_path", "root")
    update = add_command(
        "update", _run_update, summary, *path_args, mart=list(_STORED_MARTS)
    )
    update.add_argument(
        "--snapshot", help="a new folder for a plain Parquet copy of the updated mart"
    )

    jobs = [*_ZONED_STREAMS, "reaction-reach", "join-suggestions"]
    stream = add_command(
        "stream", _run_stream, "run a streaming job", "landing_path", "root", job=jobs
    )
    stream.add_argument("--cities", help="the city list, for the jobs that use zones")
    stream.add_argument("--events", help="the stored events, for join-suggestions")
    stream.add_argument(
        "--files-per-batch", type=int, default=1000, help="default: %(default)s"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, e.g. '1 minute'; else stop when caught up",
    )

    query = add_command(
        "query",
        _run_query,
        "run a ready query on a data folder",
        "data_dir",
        name=list(QUERIES),
    )
    query.add_argument(
        "--output",
        help="a new Parquet folder for the result; default: show its first rows",
    )
    add_command("list", None, "list the ready queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    handler = args.pop("run")
    if handler is None:
        for name, query in QUERIES.items():
            print(f"{name:27} {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("waypost").setLevel(logging.INFO)
    conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    handler(build_session(f"waypost {command}", conf), **args)
