"""Data quality checks on the production table: missing values, inconsistencies and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import row_count
from plantloss.schemas import MEASURE_COLUMNS, RUN_COLUMNS
from plantloss.sources.scratch import materialize

_COST_COLUMNS = [
    "material_cost",
    "rework_cost",
    "maintenance_cost",
    "energy_cost",
    "overtime_cost",
    "transportation_cost",
]

# Blocking key for duplicate detection: distinct runs rarely match on all of these columns.
_FINGERPRINT_COLUMNS = [
    "run_date",
    "machine_id",
    "product_id",
    "material_cost",
    "energy_cost",
    "total_production_cost",
]


def missing_value_profile(runs: DataFrame) -> DataFrame:
    """Return the count and fraction of nulls in each run column."""
    return (
        runs.agg(
            row_count("all_rows"),
            *[row_count(column, f"{column} IS NULL") for column in RUN_COLUMNS],
        )
        .unpivot("all_rows", RUN_COLUMNS, "column_name", "missing")
        .selectExpr(
            "column_name", "missing", "try_divide(missing, all_rows) AS missing_share"
        )
    )


def inconsistent_runs(
    runs: DataFrame, machines: DataFrame, tolerance: float = 0.015
) -> DataFrame:
    """Return one row per run and failed consistency check. Null inputs do not cause a check to fail.

    ``tolerance`` allows for amounts that were individually rounded to two decimal places.
    """
    non_negative_columns = [
        measure for measure in MEASURE_COLUMNS if measure != "material_waste"
    ]
    checks = {
        "negative_measure": f"least({', '.join(non_negative_columns)}) < 0",
        "rejects_over_output": "rejected_units > actual_quantity",
        "rework_over_rejects": "rework_units > rejected_units",
        "waste_mismatch": f"abs(material_waste - (actual_material_usage - standard_material_usage)) > {tolerance}D",
        "total_too_low": f"{' + '.join(_COST_COLUMNS)} - total_production_cost > {tolerance}D",
    }
    check_names = [*checks, "before_installation"]
    # Reduce the measures to boolean flags first to keep the join input narrow.
    flags = [f"{check} AS {name}" for name, check in checks.items()]
    return (
        join_lookup(
            runs.selectExpr("production_id", "machine_id", "run_date", *flags),
            machines,
            ["machine_id"],
            "left",
        )
        .withColumn("before_installation", F.expr("run_date < installation_date"))
        .unpivot("production_id", check_names, "check_name", "failed")
        .filter("failed")
        .drop("failed")
    )


def duplicate_run_leakage(priced_runs: DataFrame) -> DataFrame:
    """Return each duplicate of a run, excluding the first occurrence, with the leakage it double-counts."""
    candidates = materialize(
        find_duplicate_candidates(priced_runs).select(
            "production_id", "total_leakage", *RUN_COLUMNS
        ),
        "copies",
    )
    return find_duplicate_runs(candidates).selectExpr(
        "production_id",
        "first_production_id",
        "bookings",
        "total_leakage AS overstated_leakage",
    )


def find_duplicate_candidates(runs: DataFrame) -> DataFrame:
    """Return runs that share a fingerprint with another run. The fingerprint hashes a few selective, non-label columns."""
    fingerprinted_runs = runs.withColumn(
        "fingerprint", F.xxhash64(*_FINGERPRINT_COLUMNS)
    )
    duplicate_keys = materialize(
        fingerprinted_runs.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .drop("count"),
        "repeated",
    )
    return join_lookup(
        fingerprinted_runs, duplicate_keys, ["fingerprint"], "left_semi"
    ).drop("fingerprint")


def find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return runs that match an earlier run on every run column.

    Each row gets the original's ``first_production_id`` and the number of occurrences in ``bookings``. This compares
    full rows and scans the input twice, so pass the materialized output of ``find_duplicate_candidates``.
    """
    # Pack the columns into a struct so that the comparison is null-safe.
    packed_runs = runs.withColumn("run", F.struct(*RUN_COLUMNS)).drop(*RUN_COLUMNS)
    first_id_agg = F.expr("min(production_id) AS first_production_id")
    duplicate_groups = (
        packed_runs.groupBy("run")
        .agg(first_id_agg, row_count("bookings"))
        .filter("bookings > 1")
    )
    matched_runs = join_lookup(
        packed_runs, materialize(duplicate_groups, "originals"), ["run"]
    )
    return matched_runs.filter("production_id > first_production_id").drop("run")
