"""Direct and indirect losses per run, with per-machine totals and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.config import CascadeModel
from plantloss.distributed.ordering import (
    desc_sort_key,
    compute_running_totals,
    top_n,
    with_top_average_ranks,
    with_average_ranks,
)
from plantloss.distributed.skew import join_lookup
from plantloss.functions.aggregates import total
from plantloss.functions.cascade import indirect_loss
from plantloss.schemas import CASCADE_IMPACTS
from plantloss.sources.scratch import materialize

LOSS_COLUMNS = ["direct_loss", "indirect_loss", "total_cascade_loss"]


def with_cascade(
    priced_runs: DataFrame, model: CascadeModel = CascadeModel()
) -> DataFrame:
    """Add ``direct_loss`` (the leakage, or 0 if the runs are not priced), ``indirect_loss`` and their total."""
    direct_loss = F.expr(
        "total_leakage" if "total_leakage" in priced_runs.columns else "0D"
    )
    losses = priced_runs.withColumns(
        {"direct_loss": direct_loss, "indirect_loss": indirect_loss(model)}
    )
    return losses.withColumn(
        "total_cascade_loss", F.expr("direct_loss + indirect_loss")
    )


def run_impacts(
    priced_runs: DataFrame, model: CascadeModel = CascadeModel()
) -> DataFrame:
    """Build the cascade impacts table: each run's losses and the columns needed to trace them."""
    return with_cascade(priced_runs, model).select(*CASCADE_IMPACTS.names)


def rank_machines(impacts: DataFrame) -> DataFrame:
    """Return each machine's losses and its ``cascade_rank`` by total loss, highest first."""
    ranked = with_average_ranks(
        _machine_totals(impacts), cascade_rank="total_cascade_loss"
    )
    return ranked.orderBy("cascade_rank", "machine_id")


def top_machines(impacts: DataFrame, count: int = 10) -> DataFrame:
    """Return the root-cause machines: the top ``count`` by direct plus indirect loss."""
    totals = _machine_totals(impacts).select("machine_id", "total_cascade_loss")
    return top_n(totals, count, machine_sort_order())


def worst_machines(impacts: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of ``rank_machines`` with their ``place``, without ranking the other machines."""
    totals = _machine_totals(impacts)
    return with_top_average_ranks(
        top_n(totals, count, machine_sort_order()),
        totals,
        count,
        cascade_rank="total_cascade_loss",
    )


def indirect_loss_uplift(impacts: DataFrame) -> DataFrame:
    """Return each machine's ratio of indirect to direct loss and its change in rank when indirect loss is included."""
    ranked = with_average_ranks(
        _machine_totals(impacts),
        direct_rank="direct_loss",
        cascade_rank="total_cascade_loss",
    )
    return ranked.selectExpr(
        "machine_id",
        "try_divide(indirect_loss, direct_loss) AS indirect_ratio",
        "direct_rank",
        "cascade_rank",
        "direct_rank - cascade_rank AS places_gained",
    )


def machine_list(impacts: DataFrame) -> DataFrame:
    """Return each machine's loss totals, with ``machine_order`` numbering machines by their lowest ``production_id``."""
    machines = _machine_totals(impacts, F.expr("min(production_id) AS first_booking"))
    return compute_running_totals(
        machines, ["first_booking"], machine_order="1L"
    ).rows.selectExpr(
        "machine_id",
        "machine_order",
        "direct_loss AS machine_direct",
        "indirect_loss AS machine_indirect",
        "direct_loss + indirect_loss AS machine_total",
    )


def machine_records(impacts: DataFrame, machine_id: int) -> DataFrame:
    """Return the per-run losses of one machine."""
    return impacts.filter(F.col("machine_id") == machine_id).select(
        "production_id", *LOSS_COLUMNS
    )


def machine_breakdown(impacts: DataFrame, machine_id: int) -> DataFrame:
    """Return one machine's loss totals. If one of a run's two losses is null, the other is still counted."""
    totals = machine_records(impacts, machine_id).agg(
        total("direct_loss"), total("indirect_loss")
    )
    return totals.withColumn(
        "total_cascade_loss", F.expr("direct_loss + indirect_loss")
    )


def drilldown(impacts: DataFrame) -> DataFrame:
    """Return the per-run losses of all machines, joined with the machine totals from ``machine_list``."""
    machines = materialize(machine_list(impacts), "machine_list")
    return join_lookup(impacts, machines, ["machine_id"]).select(
        "production_id",
        "machine_id",
        "machine_order",
        *LOSS_COLUMNS,
        "machine_direct",
        "machine_indirect",
        "machine_total",
    )


def machine_sort_order() -> list[Column | str]:
    """Return the sort keys for machine totals, shared by all cascade reports."""
    return [desc_sort_key("total_cascade_loss"), "machine_id"]


def _machine_totals(impacts: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        impacts.filter("machine_id IS NOT NULL")
        .groupBy("machine_id")
        .agg(*map(total, LOSS_COLUMNS), *extra_aggs)
    )
