"""Aggregate scored runs into a prioritized list of problems and recommended actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.config import PRIORITY_LEVELS, CascadeModel, Recovery
from plantloss.distributed.ordering import desc_sort_key, top_n
from plantloss.functions.aggregates import mean, row_count, total
from plantloss.functions.priority import recommended_action
from plantloss.operators.cascade import with_cascade
from plantloss.schemas import MACHINE_PRODUCT_KEY, PROBLEM_KEY


def problem_table(scored_runs: DataFrame, recovery: Recovery = Recovery()) -> DataFrame:
    """Return leakage, priority, recommended action and potential saving by machine, product, shift and downtime reason.

    ``priority_level`` is the most frequent level among the group's runs. Ties resolve to the least severe level.
    """
    max_count_sql = f"greatest({', '.join(PRIORITY_LEVELS)})"
    mode_cases = " ".join(f"WHEN {level} THEN '{level}'" for level in PRIORITY_LEVELS)
    return (
        scored_runs.dropna(subset=PROBLEM_KEY)
        .groupBy(*PROBLEM_KEY)
        .agg(
            total("total_leakage"),
            mean("priority_score"),
            *[
                row_count(level, f"priority_level = '{level}'")
                for level in PRIORITY_LEVELS
            ],
        )
        .withColumns(
            {
                "priority_level": F.expr(f"CASE {max_count_sql} {mode_cases} END"),
                "recommended_action": recommended_action(),
                "potential_saving": F.expr(
                    f"total_leakage * {recovery.fixed_problem}D"
                ),
            }
        )
        .drop(*PRIORITY_LEVELS)
    )


def top_problems(
    scored_runs: DataFrame,
    count: int = 10,
    fix_first_count: int = 3,
    recovery: Recovery = Recovery(),
) -> DataFrame:
    """Return the top ``count`` problems by leakage, flagging the first ``fix_first_count`` as ``fix_first``."""
    problems = problem_table(scored_runs, recovery).drop("priority_score")
    return top_n(problems, count, _problem_sort_order()).withColumn(
        "fix_first", F.col("place") <= fix_first_count
    )


def filter_top_problem_runs(priced_runs: DataFrame, count: int = 10) -> DataFrame:
    """Return all runs of the machine-product pairs that appear in the top ``count`` problems.

    Problems are ranked by leakage and a run's score depends only on its own pair, so only these runs
    need to be scored for ``top_problems``.
    """
    pairs = set(
        _top_problems_by_leakage(priced_runs, count)
        .select(*MACHINE_PRODUCT_KEY)
        .collect()
    )
    predicates = [
        f"machine_id = {machine_id}L AND product_id = {product_id}L"
        for machine_id, product_id in sorted(pairs)
    ]
    return priced_runs.filter(" OR ".join(predicates) or "false")


def priority_matrix(priced_runs: DataFrame) -> DataFrame:
    """Return the run count and total leakage of each machine-product pair."""
    return (
        priced_runs.dropna(subset=MACHINE_PRODUCT_KEY)
        .groupBy(*MACHINE_PRODUCT_KEY)
        .agg(row_count("frequency"), total("impact", "total_leakage"))
    )


def financial_impact(
    priced_runs: DataFrame,
    model: CascadeModel = CascadeModel(),
    recovery: Recovery = Recovery(),
    fix_first_count: int = 3,
) -> DataFrame:
    """Return one row with the plant's direct and indirect loss and the saving from fixing its top problems."""
    losses = with_cascade(priced_runs, model).select("direct_loss", "indirect_loss")
    top_problem_leakage = _top_problems_by_leakage(priced_runs, fix_first_count).select(
        "total_leakage"
    )
    return (
        losses.unionByName(top_problem_leakage, allowMissingColumns=True)
        .agg(
            total("direct_loss"),
            total("indirect_loss"),
            total("fixed_leakage", "total_leakage"),
        )
        .selectExpr(
            "direct_loss",
            "indirect_loss",
            "direct_loss + indirect_loss AS total_loss",
            "try_divide(indirect_loss, direct_loss) AS indirect_ratio",
            f"fixed_leakage * {recovery.fixed_problem}D AS fix_first_saving",
        )
    )


def _top_problems_by_leakage(priced_runs: DataFrame, count: int) -> DataFrame:
    leakage_by_problem = (
        priced_runs.dropna(subset=PROBLEM_KEY)
        .groupBy(*PROBLEM_KEY)
        .agg(total("total_leakage"))
    )
    return leakage_by_problem.orderBy(*_problem_sort_order()).limit(count)


def _problem_sort_order() -> list[Column | str]:
    return [desc_sort_key("total_leakage"), *PROBLEM_KEY]
