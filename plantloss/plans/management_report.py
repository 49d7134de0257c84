"""Build the management report, with metrics formatted as rupee amounts and percentages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.concurrency import run_concurrently
from plantloss.config import Settings
from plantloss.functions import formatting
from plantloss.functions.leakage import LEAKAGE_CATEGORIES
from plantloss.operators import scenarios
from plantloss.operators.cascade import with_cascade
from plantloss.operators.leakage import with_leakage
from plantloss.operators.rollups import Rollup, materialize_rollups, sum_aggregates
from plantloss.plans import dashboard
from plantloss.sources import files, scratch
from plantloss.sources.outputs import mark_stale, create_overwrite_writer, write_table

HEADINGS = {
    "overview": "Headlines",
    "fix_loss": "Fix first: what each problem costs",
    "fix_saving": "Fix first: what each fix would save",
    "category": "Leakage by category",
    "whatif": "What-if savings",
    "downtime_cut": "Savings by percentage cut in downtime",
    "machine_direct": "Direct loss by machine",
    "machine_indirect": "Knock-on loss by machine",
    "machine_total": "Total cascade loss by machine",
}


def publish(runs: DataFrame, output: str, settings: Settings = Settings()) -> DataFrame:
    """Overwrite the report under ``output`` and return its metrics, each with an ``amount`` and ``display`` text.

    ``report`` contains the UTF-8 text as part files ordered by file name, and ``figures`` contains the metrics table.
    """
    spark = runs.sparkSession
    mark_stale(
        spark,
        files.join(output, "figures"),
        "a later report was started and has not finished",
    )
    with scratch.scope(spark):
        metrics = scratch.materialize(
            _build_metrics(with_leakage(runs, settings.rates), settings), "figures"
        )
        create_overwrite_writer(_text(metrics), files.join(output, "report")).format(
            "text"
        ).save()
        return write_table(
            metrics.drop("position", "advice"), files.join(output, "figures")
        )


def _build_metrics(runs_with_leakage: DataFrame, settings: Settings) -> DataFrame:
    rollups = dashboard.chart_rollups(
        settings, "leakage_by_category", "whatif_savings", "downtime_saving_curve"
    )
    loss_aggregates = sum_aggregates("direct_loss", "indirect_loss")
    rollups["machines"] = Rollup(
        "machine_id",
        loss_aggregates,
        lambda totals: totals.dropna(subset="machine_id").fillna(0),
    )
    jobs = [
        lambda: materialize_rollups(
            with_cascade(runs_with_leakage, settings.cascade), rollups
        ),
        lambda: dashboard.scored_tables(runs_with_leakage, settings),
    ]
    rollup_builders, scored_builders = run_concurrently(
        runs_with_leakage.sparkSession, lambda job: job(), jobs
    )
    kpis = scored_builders["executive_kpis"]()
    problems = scored_builders["top_problems"]().filter("fix_first")
    sections = [
        _build_report_lines(
            kpis.unpivot([], kpis.columns, "item", "amount"),
            "item",
            {"overview": "amount"},
            kpis.columns,
        ),
        _build_report_lines(
            rollup_builders["leakage_by_category"](),
            "category",
            {"category": "leakage"},
            list(LEAKAGE_CATEGORIES),
        ),
        _build_report_lines(
            rollup_builders["whatif_savings"](),
            "scenario",
            {"whatif": "saving"},
            list(scenarios.SCENARIOS),
        ),
        _build_report_lines(
            rollup_builders["downtime_saving_curve"](),
            "reduce_pct",
            {"downtime_cut": "saving"},
        ),
        _build_report_lines(
            rollup_builders["machines"](),
            "machine_id",
            {
                "machine_direct": "direct_loss",
                "machine_indirect": "indirect_loss",
                "machine_total": "direct_loss + indirect_loss",
            },
        ),
        _build_report_lines(
            problems,
            "place",
            {"fix_loss": "total_leakage", "fix_saving": "potential_saving"},
            subject="concat('Machine ', machine_id, ' - Product ', product_id)",
            advice="concat(priority_level, ' priority: ', recommended_action)",
        ),
    ]
    section = F.col("section")
    display = (
        F.when(
            (section == "overview") & (F.col("item") == "leakage_pct"),
            formatting.format_percent("amount"),
        )
        .when(section == "category", formatting.format_currency("amount", 2, symbol=""))
        .when(section == "whatif", formatting.format_currency("amount", 2))
        .otherwise(formatting.format_currency("amount"))
    )
    return reduce(DataFrame.union, sections).withColumn("display", display)


def _build_report_lines(
    df: DataFrame,
    item_column: str,
    amount_exprs: dict[str, str],
    item_order: list[str] | None = None,
    subject: str = "NULL",
    advice: str = "NULL",
) -> DataFrame:
    """Unpivot each row into one line per section in ``amount_exprs``. Items must be numeric unless ``item_order`` is given."""
    position_expr = (
        f"array_position(array({', '.join(map(repr, item_order))}), {item_column})"
        if item_order
        else item_column
    )
    stack_args = ", ".join(
        f"'{section}', {amount_expr}" for section, amount_expr in amount_exprs.items()
    )
    return df.selectExpr(
        f"stack({len(amount_exprs)}, {stack_args}) AS (section, amount)",
        f"string({item_column}) AS item",
        f"string({subject}) AS subject",
        f"bigint({position_expr}) AS position",
        f"string({advice}) AS advice",
    ).select("section", "item", "subject", "amount", "position", "advice")


def _text(metrics: DataFrame) -> DataFrame:
    section_index = F.array_position(F.lit(list(HEADINGS)), F.col("section")).cast(
        "int"
    )
    heading_line = F.concat(
        F.lit("\n"), F.element_at(F.lit(list(HEADINGS.values())), section_index)
    ).alias("line")
    metric_line = F.expr(
        "concat_ws('  ', '', concat(item, ':'), subject, display, advice) AS line"
    )
    headings = metrics.select("section").distinct().select("section", heading_line)
    lines = metrics.select("section", "position", metric_line).unionByName(
        headings, allowMissingColumns=True
    )
    return lines.orderBy(section_index, "position").select("line")
