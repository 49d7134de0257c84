"""BI measures that reports can slice by any dimension columns. Null dimension values form their own group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantloss.config import Recovery
from plantloss.distributed.ordering import RANK_DECIMALS, desc_sort_key
from plantloss.functions.aggregates import total_or_null
from plantloss.functions.priority import recoverable_leakage

# Per-run input columns required by the measures, in addition to the priority columns.
MEASURE_INPUTS = [
    "total_leakage",
    "total_production_cost",
    "material_leakage",
    "downtime_leakage",
    "energy_leakage",
    "quality_leakage",
    "total_cascade_loss",
]
_ADDITIVE_COLUMNS = [*MEASURE_INPUTS, "recoverable_savings", "priority_score", "runs"]

REPORT_SLICES = (
    (),
    ("month",),
    ("department",),
    ("shift",),
    ("month", "department"),
    ("month", "shift"),
    ("department", "shift"),
    ("month", "department", "shift"),
    ("machine_id",),
    ("product_id",),
)


def compute_measures(
    scored_runs: DataFrame,
    slices: Sequence[Sequence[str]] = REPORT_SLICES,
    recovery: Recovery = Recovery(),
) -> DataFrame:
    """Compute the ten numeric measures for every group of every slice in a single pass over the runs.

    ``scored_runs`` must contain ``MEASURE_INPUTS`` and the slice columns. Runs are aggregated only for the
    finest-grained slices; coarser slices are rolled up from those subtotals.
    """
    slice_names = {frozenset(dims): "+".join(dims) or "all" for dims in slices}
    slice_ids = {dims: index for index, dims in enumerate(slice_names)}
    columns = list(dict.fromkeys(column for dims in slices for column in dims))
    finest_slices = [
        dims for dims in slice_names if not any(dims < other for other in slice_names)
    ]
    source_ids = {
        dims: next(slice_ids[finest] for finest in finest_slices if dims <= finest)
        for dims in slice_names
    }

    def roll_up(df: DataFrame, predicates: Mapping[frozenset[str], str]) -> DataFrame:
        """Sum the rows matching each slice's predicate, setting dimensions outside that slice to null."""
        stack_rows = [
            ", ".join(
                [
                    f"IF({predicate}, {slice_ids[dims]}, NULL)",
                    *[f"IF({c in dims}, {c}, NULL)" for c in columns],
                ]
            )
            for dims, predicate in predicates.items()
        ]
        stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(['slice', *columns])})"
        return (
            df.selectExpr(stack_sql, *_ADDITIVE_COLUMNS)
            .filter("slice IS NOT NULL")
            .groupBy("slice", *columns)
            .agg(*map(total_or_null, _ADDITIVE_COLUMNS))
        )

    runs = scored_runs.withColumns(
        {"recoverable_savings": recoverable_leakage(recovery), "runs": F.lit(1)}
    )
    subtotals = roll_up(runs, dict.fromkeys(finest_slices, "true"))
    return roll_up(
        subtotals,
        {dims: f"slice = {source_id}" for dims, source_id in source_ids.items()},
    ).selectExpr(
        f"elt(slice + 1, {', '.join(map(repr, slice_names.values()))}) AS slice_name",
        *columns,
        "total_leakage",
        "total_production_cost",
        "coalesce(try_divide(total_leakage, total_production_cost), 0D) AS leakage_ratio",
        "material_leakage",
        "downtime_leakage AS downtime_loss",
        "energy_leakage",
        "quality_leakage AS quality_loss",
        "priority_score / runs AS priority_score",
        "total_cascade_loss AS cascade_loss",
        "recoverable_savings",
    )


def top_sources(
    priced_runs: DataFrame, by: Sequence[str] = (), count: int = 5
) -> DataFrame:
    """Return the top ``count`` machines by leakage in each group, including ties at the cutoff."""
    # Spark applies the rank filter within each task before the shuffle, so no partition receives every machine.
    rank_window = Window.partitionBy(*by).orderBy(desc_sort_key("loss", RANK_DECIMALS))
    return (
        priced_runs.groupBy(*by, "machine_id")
        .agg(total_or_null("loss", "total_leakage"))
        .filter("loss IS NOT NULL")
        .withColumn("loss_rank", F.rank().over(rank_window))
        .filter(F.col("loss_rank") <= count)
    )
