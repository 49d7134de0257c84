"""Refresh all tables behind the seven dashboard pages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from plantloss.concurrency import run_concurrently
from plantloss.config import Settings
from plantloss.functions.leakage import LEAKAGE_CATEGORIES, expected_costs
from plantloss.operators import actions, cascade, csv_lines, scenarios, summaries
from plantloss.operators.leakage import with_leakage
from plantloss.operators.priority import with_priority
from plantloss.operators.rollups import (
    MONTH,
    Rollup,
    materialize_rollups,
    sum_aggregates,
)
from plantloss.plans.exports import export_cascade
from plantloss.schemas import FACT_PRODUCTION, PROBLEM_KEY
from plantloss.sources import csv_files, files, scratch
from plantloss.sources.outputs import (
    control_sheet,
    mark_stale,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

_TableBuilders = dict[str, Callable[[], DataFrame]]


class PageTable(NamedTuple):
    page: str
    control_column: str


# Each table is assigned to the first page that displays it.
PAGE_TABLES = {
    "executive_kpis": PageTable("overview", "recoverable_savings"),
    "top_machines": PageTable("overview", "total_leakage"),
    "leakage_by_category": PageTable("overview", "leakage"),
    "monthly_trends": PageTable("overview", "total_leakage"),
    "expected_vs_actual": PageTable("cost", "actual"),
    "product_leaderboards": PageTable("cost", "amount"),
    "leakage_by_shift_and_department": PageTable("cost", "total_leakage"),
    "machine_performance": PageTable("machine", "lost_prod"),
    "downtime_by_reason": PageTable("machine", "downtime_hrs"),
    "supplier_waste": PageTable("quality", "material_waste"),
    "department_energy_kwh": PageTable("energy_labor", "expected_kwh"),
    "shift_productivity": PageTable("energy_labor", "overtime_hours"),
    "top_cascade_machines": PageTable("cascade", "total_cascade_loss"),
    "cascade_machine_drilldown": PageTable("cascade", "indirect_loss"),
    "downtime_saving_curve": PageTable("cascade", "saving"),
    "top_problems": PageTable("actions", "potential_saving"),
    "priority_matrix": PageTable("actions", "impact"),
}

# Additional tables written when refreshing from raw files.
LOAD_TABLES = {
    "cascade_export": PageTable("load", "total_cascade_loss"),
    "ingest_rejected_lines": PageTable("load", "line_no"),
}

_SHEET = "control_sheet"
_UNFINISHED = "a later refresh was started and has not finished"


def refresh(
    runs: DataFrame, cascade_path: str, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Overwrite the page tables under ``output`` and return their control totals.

    Existing control totals are marked stale first, and the new ones are written last. If ``cascade_path`` has no
    complete export, the cascade page is skipped with a warning: it is omitted from the control totals and its existing
    tables are marked stale.
    """
    mark_stale(runs.sparkSession, files.join(output, _SHEET), _UNFINISHED)
    return _write_sheet(_write_pages(runs, cascade_path, output, settings), output)


def refresh_from_files(
    spark: SparkSession, source: str, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Run ``refresh_from_lines`` on a raw CSV file or a directory of CSV files."""
    with scratch.scope(spark):
        return refresh_from_lines(csv_files.read_lines(spark, source), output, settings)


def refresh_from_lines(
    lines: DataFrame, output: str, settings: Settings = Settings()
) -> DataFrame:
    """Refresh the dashboard from raw CSV lines, without a separate load or export step.

    Valid lines from all files become the runs. Invalid lines are quarantined with a rejection reason, and the job
    exports its own cascade table as CSV. Both outputs appear in the control totals under the ``load`` page.
    """
    spark, (cascade_path, quarantine_path) = lines.sparkSession, (
        files.join(output, name) for name in LOAD_TABLES
    )
    mark_stale(spark, files.join(output, _SHEET), _UNFINISHED)
    with scratch.scope(spark):
        parsed = scratch.materialize(csv_lines.parse(lines), "parsed_lines")
        runs = scratch.materialize(
            csv_lines.accepted_runs(parsed).select(*FACT_PRODUCTION.names), "runs"
        )
        rejected = write_table(csv_lines.rejected_lines(parsed), quarantine_path)
        load_tables = dict(
            zip(LOAD_TABLES, (export_cascade(runs, cascade_path, settings), rejected))
        )
        return _write_sheet(
            load_tables | _write_pages(runs, cascade_path, output, settings), output
        )


def chart_rollups(settings: Settings, *names: str) -> dict[str, Rollup]:
    """Return rollups for the named charts that are additive and can therefore be computed from partial aggregates."""
    rates = settings.rates
    improvements = settings.improvements
    actual_columns = [
        "material_cost",
        "overtime_cost",
        "energy_cost",
        "maintenance_cost",
        "actual_quantity",
    ]
    rollups = {
        "monthly_trends": summaries.monthly_trends.rollup(),
        "machine_performance": summaries.machine_performance.rollup(rates),
        "leakage_by_category": Rollup(
            MONTH,
            sum_aggregates(*LEAKAGE_CATEGORIES.values()),
            summaries.leakage_by_category,
        ),
        "downtime_by_reason": Rollup(
            "downtime_reason",
            sum_aggregates("downtime_hrs"),
            summaries.downtime_by_reason,
        ),
        "supplier_waste": Rollup(
            "supplier_id",
            sum_aggregates("material_waste", "rejected_units"),
            summaries.supplier_waste,
        ),
        "expected_vs_actual": Rollup(
            MONTH,
            sum_aggregates(*expected_costs(rates), *actual_columns),
            partial(summaries.expected_vs_actual, rates=rates),
        ),
        "product_leaderboards": Rollup(
            "product_id",
            sum_aggregates(
                "total_leakage",
                "rework_cost",
                "standard_material_usage",
                "actual_material_usage",
            ),
            summaries.product_leaderboards,
        ),
        "department_energy_kwh": Rollup(
            "department",
            sum_aggregates("energy_consumption_kwh", "expected_energy_cost"),
            partial(summaries.department_energy_kwh, rates=rates),
        ),
        "shift_productivity": Rollup(
            "shift",
            sum_aggregates("actual_quantity", "production_time_hrs", "overtime_hours"),
            summaries.shift_productivity,
        ),
        "downtime_saving_curve": Rollup(
            MONTH,
            sum_aggregates("downtime_leakage"),
            partial(scenarios.downtime_saving_curve, cuts=improvements),
        ),
        "whatif_savings": Rollup(
            MONTH,
            sum_aggregates(
                "material_waste", "downtime_hrs", "rejected_units", "overtime_cost"
            ),
            partial(scenarios.whatif_savings, cuts=improvements, rates=rates),
        ),
    }
    return {name: rollups[name] for name in names if name in rollups}


def scored_tables(runs_with_leakage: DataFrame, settings: Settings) -> _TableBuilders:
    """Return builders for the tables that share one materialized, column-pruned copy of the scored runs."""
    required_columns = [
        *PROBLEM_KEY,
        "department",
        "total_leakage",
        "total_production_cost",
    ]
    scored = with_priority(
        runs_with_leakage, settings.scoring, keep=required_columns
    ).select(*required_columns, "priority_score", "priority_level")
    scored = scratch.materialize(scored, "scored_runs")
    return {
        "executive_kpis": lambda: summaries.executive_kpis(scored, settings.recovery),
        "top_machines": lambda: summaries.top_machines(scored),
        "leakage_by_shift_and_department": lambda: summaries.leakage_by_shift_and_department(
            scored
        ),
        "top_problems": lambda: actions.top_problems(
            scored, recovery=settings.recovery
        ),
        "priority_matrix": lambda: actions.priority_matrix(scored),
    }


def _write_pages(
    runs: DataFrame, cascade_path: str, output: str, settings: Settings
) -> dict[str, DataFrame]:
    spark = runs.sparkSession
    runs_with_leakage = with_leakage(runs, settings.rates)
    table_names = list(PAGE_TABLES)
    table_groups = [
        lambda: scored_tables(runs_with_leakage, settings),
        lambda: materialize_rollups(
            runs_with_leakage, chart_rollups(settings, *table_names)
        ),
    ]
    if (cascade_export := csv_files.read_cascade(spark, cascade_path)) is not None:
        table_groups.append(lambda: _cascade_tables(cascade_export))
    else:
        reason = (
            f"no finished cascade table at {cascade_path}: skipping the cascade page"
        )
        log.warning(reason)
        for name in [
            name for name, table in PAGE_TABLES.items() if table.page == "cascade"
        ]:
            mark_stale(spark, files.join(output, name), reason)
            table_names.remove(name)
    with scratch.scope(spark):
        written_groups = run_concurrently(
            spark,
            lambda build_group: write_tables(spark, build_group(), output),
            table_groups,
        )
    return {name: table for group in written_groups for name, table in group.items()}


def _cascade_tables(cascade_export: DataFrame) -> _TableBuilders:
    impacts = scratch.materialize(
        cascade_export.select("production_id", "machine_id", *cascade.LOSS_COLUMNS),
        "impacts",
    )
    return {
        "top_cascade_machines": lambda: cascade.top_machines(impacts),
        "cascade_machine_drilldown": lambda: cascade.drilldown(impacts),
    }


def _write_sheet(tables: dict[str, DataFrame], output: str) -> DataFrame:
    table_specs = PAGE_TABLES | LOAD_TABLES
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{table_specs[name].page}'" for name in tables
    )
    control_totals = control_sheet(
        tables, {name: table_specs[name].control_column for name in tables}
    ).selectExpr(
        "table_name",
        f"CASE table_name {when_clauses} END AS page",
        "row_count",
        "coalesce(control_total, 0) AS control_total",
    )
    return write_table(control_totals, files.join(output, _SHEET))
