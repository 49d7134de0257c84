"""Cascade loss queries by run, machine, product and rule set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.config import CascadeModel
from plantloss.operators import cascade, margins, onsets, rule_sets
from plantloss.queries.inputs import PRICED_RUNS_SQL, read_impacts, read_priced
from plantloss.schemas import MEASURE_COLUMNS
from plantloss.sources.tables import read_runs, read_table


def cascade_direct_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascade table for a model with no rules, so all loss is direct."""
    return cascade.run_impacts(read_priced(spark, data_dir), CascadeModel(rules=()))


CASCADE_DIRECT_ONLY_SQL = f"""
    SELECT production_id, machine_id, product_id, shift, total_leakage AS direct_loss, 0e0 AS indirect_loss,
        total_leakage AS total_cascade_loss, downtime_reason
    FROM {PRICED_RUNS_SQL}"""


def cascade_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all machines by total cascade loss (direct plus indirect)."""
    return cascade.rank_machines(read_impacts(spark, data_dir))


_MACHINE_LOSSES_SQL = f"""(
    SELECT *, row_number() OVER (ORDER BY first_booking) AS machine_order,
        (rank() OVER by_direct + count(*) OVER by_direct) / 2 AS direct_rank,
        (rank() OVER by_total + count(*) OVER by_total) / 2 AS cascade_rank
    FROM (
        SELECT machine_id, min(production_id) AS first_booking, coalesce(sum(total_leakage), 0) AS direct_loss,
            coalesce(sum(indirect_loss), 0) AS indirect_loss, coalesce(sum(total_cascade_loss), 0) AS total_cascade_loss
        FROM {PRICED_RUNS_SQL} WHERE machine_id IS NOT NULL GROUP BY ALL)
    WINDOW by_direct AS (ORDER BY round(direct_loss, 4) DESC),
        by_total AS (ORDER BY round(total_cascade_loss, 4) DESC))"""

CASCADE_BY_MACHINE_SQL = f"""
    SELECT machine_id, direct_loss, indirect_loss, total_cascade_loss, cascade_rank FROM {_MACHINE_LOSSES_SQL}"""


def top_cascade_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines by total cascade loss (direct plus indirect)."""
    return cascade.top_machines(read_impacts(spark, data_dir))


TOP_CASCADE_MACHINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY round(total_cascade_loss, 6) DESC, machine_id)::INT AS place,
        machine_id, total_cascade_loss
    FROM {_MACHINE_LOSSES_SQL} QUALIFY place <= 10"""


def cascade_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's indirect-to-direct loss ratio and its rank change when indirect loss is included."""
    return cascade.indirect_loss_uplift(read_impacts(spark, data_dir))


CASCADE_UPLIFT_SQL = f"""
    SELECT machine_id, indirect_loss / nullif(direct_loss, 0) AS indirect_ratio, direct_rank, cascade_rank,
        direct_rank - cascade_rank AS places_gained
    FROM {_MACHINE_LOSSES_SQL}"""


def cascade_machine_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss totals per machine, numbered by first appearance, for the cascade page's machine selector."""
    return cascade.machine_list(read_impacts(spark, data_dir))


CASCADE_MACHINE_LIST_SQL = f"""
    SELECT machine_id, machine_order, direct_loss AS machine_direct, indirect_loss AS machine_indirect,
        direct_loss + indirect_loss AS machine_total
    FROM {_MACHINE_LOSSES_SQL}"""


def cascade_machine_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's losses with its machine's totals and position in the machine list."""
    return cascade.drilldown(read_impacts(spark, data_dir))


CASCADE_MACHINE_DRILLDOWN_SQL = f"""
    SELECT production_id, machine_id, machine_order, total_leakage AS direct_loss, indirect_loss, total_cascade_loss,
        machine_direct, machine_indirect, machine_total
    FROM {PRICED_RUNS_SQL} JOIN ({CASCADE_MACHINE_LIST_SQL}) USING (machine_id)"""


def cascade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs by their sequence of loss onsets and return each path's frequency, median duration and cost."""
    return onsets.loss_paths(
        read_impacts(spark, data_dir), read_table(spark, data_dir, "loss_events")
    )


CASCADE_PATHS_SQL = f"""
    WITH onsets AS (
        SELECT production_id, measure, min(started_at) AS onset FROM loss_events
        WHERE started_at IS NOT NULL AND measure IN {tuple(MEASURE_COLUMNS)} GROUP BY ALL),
    paths AS (
        SELECT production_id, string_agg(measure, '>' ORDER BY onset, measure) AS steps,
            date_diff('microsecond', min(onset), max(onset)) / 6e7 AS minutes
        FROM onsets GROUP BY ALL)
    SELECT coalesce(steps, '') AS path, count(*) AS run_count, count(DISTINCT machine_id) AS machine_count,
        coalesce(sum(total_leakage), 0) AS direct_loss, coalesce(sum(indirect_loss), 0) AS indirect_loss,
        median(minutes) AS median_minutes
    FROM {PRICED_RUNS_SQL} LEFT JOIN paths USING (production_id) GROUP BY 1"""


def product_margin_erosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's direct and indirect losses as a fraction of its standard margin."""
    return margins.margin_erosion(
        read_priced(spark, data_dir), read_table(spark, data_dir, "dim_product")
    )


PRODUCT_MARGIN_EROSION_SQL = f"""
    SELECT *, if(standard_margin > 0, (direct_loss + indirect_loss) / standard_margin, NULL) AS erosion
    FROM (
        SELECT product_id, coalesce(sum(actual_quantity - rejected_units), 0)::BIGINT AS good_units,
            good_units * any_value(selling_price - standard_cost) AS standard_margin,
            coalesce(sum(total_leakage), 0) AS direct_loss, coalesce(sum(indirect_loss), 0) AS indirect_loss
        FROM dim_product LEFT JOIN {PRICED_RUNS_SQL} USING (product_id) GROUP BY 1)"""


def cascade_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's indirect loss under each user-defined rule set."""
    return rule_sets.compare_rule_sets(
        read_runs(spark, data_dir), _read_checked_rules(spark, data_dir)
    )


def cascade_multi_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indirect loss per machine and rule set, propagated through rule chains and cycles for up to ten hops."""
    return rule_sets.compute_multi_hop_losses(
        read_runs(spark, data_dir), _read_checked_rules(spark, data_dir)
    )


def _read_checked_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    rules_df = read_table(spark, data_dir, "cascade_rules")
    rule_sets.log_invalid_rules(rules_df)
    return rules_df


_RULE_SET_LOSSES_SQL = f"""(
    WITH RECURSIVE
    usable AS (SELECT * FROM cascade_rules WHERE cause IN {MEASURE_COLUMNS} AND effect IN {MEASURE_COLUMNS}),
    readings AS (
        SELECT production_id, unnest({MEASURE_COLUMNS}) AS measure, unnest([{", ".join(MEASURE_COLUMNS)}]) AS value
        FROM fact_production),
    flow AS (
        SELECT rule_set, production_id, measure, 0 AS hops, value AS units
        FROM readings JOIN (SELECT DISTINCT rule_set, cause AS measure FROM usable) USING (measure)
        UNION ALL
        SELECT flow.rule_set, flow.production_id, effect, hops + 1, sum(units * coefficient)
        FROM flow
        JOIN usable ON usable.rule_set = flow.rule_set AND cause = flow.measure
        JOIN readings ON readings.production_id = flow.production_id AND readings.measure = effect
        WHERE value > 0 AND hops < 10 GROUP BY ALL),
    run_losses AS (
        SELECT rule_set, production_id, bool_or(hops = 0 AND units IS NULL) AS is_void,
            sum(units * price) FILTER (hops = 1) AS first_hop, sum(units * price) FILTER (hops > 0) AS all_hops
        FROM (
            SELECT *, CASE measure WHEN 'overtime_hours' THEN 300 WHEN 'rejected_units' THEN 50
                WHEN 'rework_units' THEN 40 WHEN 'material_waste' THEN 10 WHEN 'maintenance_cost' THEN 1
                ELSE 100 END AS price
            FROM flow)
        GROUP BY ALL),
    sets AS (
        SELECT rule_set, count(*) FILTER (rule_id IN (SELECT rule_id FROM usable)) AS rules_used
        FROM cascade_rules GROUP BY ALL)
    SELECT rule_set, machine_id, rules_used, count(*) FILTER (is_void) AS void_runs,
        coalesce(sum(first_hop) FILTER (NOT is_void), 0) AS first_hop_loss,
        coalesce(sum(all_hops) FILTER (NOT is_void), 0) AS all_hop_loss
    FROM (
        SELECT production_id, machine_id, unnest((SELECT list(sets) FROM sets), recursive := true)
        FROM fact_production WHERE machine_id IS NOT NULL)
    LEFT JOIN run_losses USING (rule_set, production_id) GROUP BY ALL)"""

CASCADE_CUSTOM_RULES_SQL = f"""
    SELECT rule_set, machine_id, rules_used, void_runs, first_hop_loss AS indirect_loss FROM {_RULE_SET_LOSSES_SQL}"""

CASCADE_MULTI_HOP_SQL = f"SELECT rule_set, machine_id, first_hop_loss, all_hop_loss FROM {_RULE_SET_LOSSES_SQL}"
