"""Validate the written marts against the invariants that downstream consumers rely on."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.plans.marts import friends, users, zones
from waypost.plans.marts.refresh import refresh
from waypost.storage.scratch import new_scratch_path


def audit_user_mart(mart: DataFrame) -> DataFrame:
    """Count the users that violate each rule, as (mart, rule, violations)."""
    has_consecutive_duplicates = "exists(zip_with(travel_array, slice(travel_array, 2, size(travel_array)), (a, b) -> a = b), x -> x)"
    return _count_violations(
        "users",
        mart,
        ["user_id"],
        one_row_per_user="count(*) > 1 OR user_id IS NULL",
        count_is_length="bool_or(NOT travel_count <=> array_size(travel_array))",
        last_move_is_current_city="bool_or(try_element_at(travel_array, -1) != act_city)",
        every_move_changes_city=f"bool_or({has_consecutive_duplicates})",
    )


def audit_zone_mart(mart: DataFrame) -> DataFrame:
    """Count the (zone, week) or (zone, month) groups that violate each rule, as (mart, rule, violations)."""

    def build_totals_mismatch_expr(period: str) -> str:
        totals = (
            f"struct({', '.join(f'{period}_{name}' for name in zones.COUNTED_TYPES)})"
        )
        return f"min({totals}) != max({totals})"

    weekly_violations = _count_violations(
        "zones",
        mart,
        ["zone_id", "week"],
        one_row_per_cell="count(*) > count(DISTINCT struct(month))",
        week_touches_month="bool_or(month NOT IN (trunc(week, 'month'), trunc(date_add(week, 6), 'month')))",
        week_totals_agree=build_totals_mismatch_expr("week"),
    )
    return weekly_violations.union(
        _count_violations(
            "zones",
            mart,
            ["zone_id", "month"],
            month_totals_agree=build_totals_mismatch_expr("month"),
        )
    )


def audit_friend_mart(mart: DataFrame) -> DataFrame:
    """Count the user pairs that violate each rule, as (mart, rule, violations)."""
    return _count_violations(
        "friends",
        mart.selectExpr(
            "*",
            "least(user_left, user_right) AS low",
            "greatest(user_left, user_right) AS high",
        ),
        ["low", "high"],
        two_different_users="low <=> high",
        both_directions="count_if(user_left < user_right) != count_if(user_left > user_right)",
    )


def _count_violations(
    mart_name: str, mart: DataFrame, group_keys: list[str], **violation_exprs: str
) -> DataFrame:
    """Return one row per rule with the number of groups that match its aggregate condition in `violation_exprs`."""
    violation_flags = mart.groupBy(*group_keys).agg(*aliased_exprs(**violation_exprs))
    counts = violation_flags.agg(
        *aliased_exprs(
            mart=f"'{mart_name}'",
            **{rule: f"count_if({rule})" for rule in violation_exprs},
        )
    )
    return counts.unpivot("mart", list(violation_exprs), "rule", "violations")


def audit_marts(spark: SparkSession, root: str) -> DataFrame:
    """Return (mart, rule, violations) for the three marts under `root`. Valid marts have zero violations."""
    audits = {
        users.FOLDER: audit_user_mart,
        zones.FOLDER: audit_zone_mart,
        friends.OUTPUT_DIR: audit_friend_mart,
    }
    return reduce(
        DataFrame.union,
        [
            audit(spark.read.parquet(f"{root}/{folder}"))
            for folder, audit in audits.items()
        ],
    )


def mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the three marts and count the violations of each rule in the written output."""
    dataset = Dataset(spark, data_dir)
    root = new_scratch_path(spark, "marts")
    refresh(spark, dataset.events_path, dataset.cities_path, root)
    return audit_marts(spark, root)
