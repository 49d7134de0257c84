"""Comparison of user-defined cause-and-effect rule sets by the indirect loss they attribute to each machine.

Rules are compiled to column expressions, which avoids joining them to the runs and the resulting row explosion.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantloss.config import CascadeModel, CascadeRule
from plantloss.functions.aggregates import row_count, total, total_or_null
from plantloss.functions.cascade import indirect_loss
from plantloss.schemas import MEASURE_COLUMNS
from plantloss.sources.scratch import allocate_scratch_path

log = logging.getLogger(__name__)

# Maximum number of rule sets evaluated in one pass over the runs, which bounds the query plan size.
SETS_PER_PASS = 32


class _RuleSet(NamedTuple):
    name: str
    rules_used: int
    model: CascadeModel


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules ignored because their cause or effect is not an exact measure name; ``fault`` says which."""
    return _with_validation_error(rules).filter("fault IS NOT NULL")


def log_invalid_rules(rules: DataFrame) -> None:
    """Log a warning for every rule that is ignored."""
    for rule in find_invalid_rules(rules).toLocalIterator():
        log.warning(
            "ignoring rule %(rule_id)s of %(rule_set)r, %(cause)s -> %(effect)s: %(fault)s",
            rule.asDict(),
        )


def compare_rule_sets(
    runs: DataFrame, rules: DataFrame, cost_model: CascadeModel = CascadeModel()
) -> DataFrame:
    """Compute the single-hop indirect loss (no rule chaining) per rule set and machine.

    A run with a null in any of a rule set's cause columns adds no loss to that set and is counted in ``void_runs``.
    """

    def evaluate_batch(rule_sets: Sequence[_RuleSet]) -> DataFrame:
        losses = {
            f"loss_{index}": indirect_loss(rule_set.model)
            for index, rule_set in enumerate(rule_sets)
        }
        totals = (
            runs.filter("machine_id IS NOT NULL")
            .withColumns(losses)
            .groupBy("machine_id")
            .agg(
                *map(total, losses),
                *[row_count(f"void_{name}", f"{name} IS NULL") for name in losses],
            )
        )
        metric_exprs = [
            f"{rule_set.rules_used}L AS rules_used, void_{name} AS void_runs, {name} AS indirect_loss"
            for rule_set, name in zip(rule_sets, losses)
        ]
        return _unpivot_rule_sets(totals, rule_sets, metric_exprs)

    return _evaluate_rule_sets(rules, cost_model, evaluate_batch)


def compute_multi_hop_losses(
    runs: DataFrame,
    rules: DataFrame,
    cost_model: CascadeModel = CascadeModel(),
    max_hops: int = 10,
) -> DataFrame:
    """Compute the first-hop loss and the loss over all chains of up to ``max_hops`` rules, per rule set and machine.

    Cycles make the number of chains exponential, so they are not enumerated. Instead, each iteration
    updates the unit cost of every effect on a run: 0 unless the effect's value is positive, otherwise
    its own unit cost plus the propagated cost of its downstream effects.
    """

    def evaluate_batch(rule_sets: Sequence[_RuleSet]) -> DataFrame:
        measures = {
            measure
            for rs in rule_sets
            for rule in rs.model.rules
            for measure in (rule.cause, rule.effect)
        }
        unit_costs = _preaggregate_runs(runs, sorted(measures))
        for hop in range(max_hops):
            cost_exprs = [
                expr
                for i, rs in enumerate(rule_sets)
                for expr in _unit_cost_exprs(rs.model, i, hop > 0)
            ]
            unit_costs = unit_costs.selectExpr(
                "machine_id", *sorted(measures), *cost_exprs
            )
        losses = {}
        for index, rule_set in enumerate(rule_sets):
            loss_terms = [
                f"{rule.cause} * {_propagated_cost_sql(rule, index)}"
                for rule in rule_set.model.rules
            ]
            losses[f"first_{index}"] = indirect_loss(rule_set.model)
            losses[f"all_{index}"] = F.expr(" + ".join(["0D", *loss_terms]))
        totals = (
            unit_costs.withColumns(losses)
            .groupBy("machine_id")
            .agg(*map(total, losses))
        )
        metric_exprs = [
            f"first_{i} AS first_hop_loss, all_{i} AS all_hop_loss"
            for i in range(len(rule_sets))
        ]
        return _unpivot_rule_sets(totals, rule_sets, metric_exprs)

    if max_hops < 1:
        raise ValueError("a chain has at least one rule")
    return _evaluate_rule_sets(rules, cost_model, evaluate_batch)


def _preaggregate_runs(runs: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each machine's runs, grouped by which measures are null and which are positive.

    Each group has the same active effects as its runs and losses are linear in the causes, so the
    aggregated rows give the same total loss with far less work.
    """
    base3_terms = [
        f"coalesce(int({measure} > 0), 2) * {3**position}L"
        for position, measure in enumerate(measures)
    ]
    return (
        runs.filter("machine_id IS NOT NULL")
        .withColumn("pattern", F.expr(" + ".join(["0L", *base3_terms])))
        .groupBy("machine_id", "pattern")
        .agg(row_count("runs"), *map(total_or_null, measures))
    )


def _propagated_cost_sql(rule: CascadeRule, set_index: int) -> str:
    return f"{rule.coefficient}D * worth_{set_index}_{rule.effect}"


def _unit_cost_exprs(
    model: CascadeModel, set_index: int, propagate: bool
) -> Iterator[str]:
    for effect in dict.fromkeys(rule.effect for rule in model.rules):
        downstream = [
            _propagated_cost_sql(rule, set_index)
            for rule in model.rules
            if propagate and rule.cause == effect
        ]
        unit_cost_sql = " + ".join([f"{model.unit_cost(effect)}D", *downstream])
        yield f"IF({effect} > 0, {unit_cost_sql}, 0D) AS worth_{set_index}_{effect}"


def _with_validation_error(rules: DataFrame) -> DataFrame:
    measures = ", ".join(f"'{measure}'" for measure in MEASURE_COLUMNS)
    error_sql = f"""
        CASE
            WHEN cause NOT IN ({measures}) THEN 'cause is not a measure'
            WHEN effect NOT IN ({measures}) THEN 'effect is not a measure'
        END"""
    return rules.withColumn("fault", F.expr(error_sql))


def _unpivot_rule_sets(
    totals: DataFrame, rule_sets: Sequence[_RuleSet], metric_exprs: Sequence[str]
) -> DataFrame:
    structs = [
        F.struct(
            F.lit(rule_set.name).alias("rule_set"),
            F.expr(f"struct({fields}) AS figures"),
        )
        for rule_set, fields in zip(rule_sets, metric_exprs)
    ]
    return totals.select("machine_id", F.inline(F.array(*structs))).select(
        "rule_set", "machine_id", "figures.*"
    )


def _iter_rule_sets(rules: DataFrame, cost_model: CascadeModel) -> Iterator[_RuleSet]:
    """Stream rule sets to the driver, summing coefficients so that each has at most one edge per cause and effect."""
    rule_sets = (
        _with_validation_error(rules)
        .groupBy(
            "rule_set", F.expr("IF(fault IS NULL, struct(cause, effect), NULL) AS link")
        )
        .agg(total("coefficient"), row_count("rules_used", "fault IS NULL"))
        .groupBy("rule_set")
        .agg(
            total("rules_used"),
            F.expr(
                "collect_list(struct(link.cause, link.effect, coefficient)) FILTER (WHERE link IS NOT NULL)"
            ),
        )
    )
    for name, rules_used, edges in rule_sets.toLocalIterator():
        yield _RuleSet(
            name,
            rules_used,
            replace(
                cost_model, rules=tuple(CascadeRule(*edge) for edge in sorted(edges))
            ),
        )


def _evaluate_rule_sets(
    rules: DataFrame,
    cost_model: CascadeModel,
    evaluate_batch: Callable[[Sequence[_RuleSet]], DataFrame],
) -> DataFrame:
    """Evaluate the rule sets lazily if they fit in one batch; otherwise append each batch to shared scratch storage."""
    rule_sets = _iter_rule_sets(rules, cost_model)
    batches = iter(lambda: list(islice(rule_sets, SETS_PER_PASS)), [])
    first_batches = list(islice(batches, 2))
    if not first_batches:
        return evaluate_batch([_RuleSet("", 0, replace(cost_model, rules=()))]).limit(0)
    if len(first_batches) == 1:
        return evaluate_batch(first_batches[0])
    scratch_path = allocate_scratch_path(rules.sparkSession, "rule_sets")
    for batch in chain(first_batches, batches):
        evaluate_batch(batch).write.mode("append").parquet(scratch_path)
    return rules.sparkSession.read.parquet(scratch_path)
