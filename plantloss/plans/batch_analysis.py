"""End-to-end batch analysis job: leakage, priority, cascade and what-if savings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from plantloss.concurrency import run_concurrently
from plantloss.config import PRIORITY_LEVELS, Settings
from plantloss.functions.leakage import LEAKAGE_CATEGORIES
from plantloss.operators import cascade, leakage, priority, scenarios, summaries
from plantloss.operators.rollups import Rollup, materialize_rollups, sum_aggregates
from plantloss.plans.dashboard import chart_rollups
from plantloss.plans.ingest import read_production
from plantloss.schemas import MACHINE_PRODUCT_KEY
from plantloss.sources import csv_files, files, scratch
from plantloss.sources.outputs import mark_stale, write_table, write_tables

_TOP_COUNT = 5


def run(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "parquet",
    settings: Settings = Settings(),
) -> DataFrame:
    """Analyse the runs at ``source``, overwrite the tables under ``output`` and return the summary.

    The per-run cascade table is written as CSV, the chart data and rankings as Parquet. Any existing summary
    is marked stale first and the new one is written last, so the summary also serves as a completion marker.
    """
    with scratch.scope(spark):
        priced = leakage.with_leakage(
            read_production(spark, source, input_format), settings.rates
        )
        mark_stale(
            spark,
            files.join(output, "summary"),
            "a later analysis was started and has not finished",
        )
        stages = [_write_priorities, _write_cascade, _write_charts]
        stage_outputs = run_concurrently(
            spark, lambda stage: stage(priced, output, settings), stages
        )
        tables = {
            name: table
            for stage_tables in stage_outputs
            for name, table in stage_tables.items()
        }
        return write_table(_build_summary(tables), files.join(output, "summary"))


def _write_priorities(
    priced: DataFrame, output: str, settings: Settings
) -> dict[str, DataFrame]:
    selected_cols = [
        "production_id",
        *MACHINE_PRODUCT_KEY,
        "shift",
        "downtime_hrs",
        "total_leakage",
    ]
    scored = priority.with_priority(priced, settings.scoring, selected_cols).select(
        *selected_cols, "priority_score", "priority_level"
    )
    scored = scratch.materialize(scored, "scored_runs")
    table_builders = {
        "priority_summary": lambda: priority.level_counts(scored),
        "critical_runs": lambda: priority.top_critical_issues(scored),
        "downtime_vs_leakage": lambda: leakage.downtime_vs_leakage(scored),
    }
    return write_tables(priced.sparkSession, table_builders, output)


def _write_cascade(
    priced: DataFrame, output: str, settings: Settings
) -> dict[str, DataFrame]:
    csv_files.write_cascade(
        cascade.run_impacts(priced, settings.cascade), files.join(output, "cascade")
    )
    return {}


def _write_charts(
    priced: DataFrame, output: str, settings: Settings
) -> dict[str, DataFrame]:
    def select_top_products(totals: DataFrame) -> DataFrame:
        return summaries.product_leaderboards(totals, _TOP_COUNT).filter(
            "board = 'leakage'"
        )

    charts = chart_rollups(
        settings,
        "leakage_by_category",
        "monthly_trends",
        "whatif_savings",
        "product_leaderboards",
    )
    charts["top_products"] = charts.pop("product_leaderboards")._replace(
        finish=select_top_products
    )
    select_top_machines = partial(cascade.worst_machines, count=_TOP_COUNT)
    charts["top_machines"] = Rollup(
        "machine_id", sum_aggregates(*cascade.LOSS_COLUMNS), select_top_machines
    )
    tables = materialize_rollups(cascade.with_cascade(priced, settings.cascade), charts)
    return write_tables(priced.sparkSession, tables, output)


def _build_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results into one table with a label or item id and an amount per section and rank."""

    def build_section(
        name: str,
        table_name: str,
        amount_col: str,
        rank_expr: str = "place",
        label_col: str = "NULL",
        id_col: str = "NULL",
    ) -> DataFrame:
        return tables[table_name].selectExpr(
            f"'{name}' AS section",
            f"int({rank_expr}) AS place",
            f"string({label_col}) AS label",
            f"bigint({id_col}) AS item_id",
            f"double({amount_col}) AS amount",
        )

    def build_labelled_section(
        name: str,
        table_name: str,
        amount_col: str,
        label_col: str,
        label_order: Iterable[str],
    ) -> DataFrame:
        return build_section(
            name,
            table_name,
            amount_col,
            f"array_position(array({', '.join(map(repr, label_order))}), {label_col})",
            label_col,
        )

    sections = [
        build_labelled_section(
            "category", "leakage_by_category", "leakage", "category", LEAKAGE_CATEGORIES
        ),
        build_section(
            "month",
            "monthly_trends",
            "total_leakage",
            "row_number() OVER (ORDER BY month)",
            "month",
        ),
        build_labelled_section(
            "priority",
            "priority_summary",
            "run_count",
            "priority_level",
            PRIORITY_LEVELS,
        ),
        build_labelled_section(
            "whatif", "whatif_savings", "saving", "scenario", scenarios.SCENARIOS
        ),
        build_section("product", "top_products", "amount", id_col="product_id"),
        build_section(
            "critical", "critical_runs", "priority_score", id_col="production_id"
        ),
        build_section(
            "cascade", "top_machines", "total_cascade_loss", id_col="machine_id"
        ),
    ]
    return reduce(DataFrame.union, sections)
