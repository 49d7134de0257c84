"""Test leakage, priority and cascade calculations against hand-computed values."""

from datetime import date

import pytest
from pytest import approx

from plantloss import CascadeModel, CascadeRule, Rates, Scoring
from plantloss.functions import formatting
from plantloss.functions.leakage import LEAKAGE_CATEGORIES
from plantloss.functions.priority import priority_level
from plantloss.operators import (
    actions,
    cascade,
    labels,
    leakage,
    measures,
    priority,
    scenarios,
    summaries,
    variance,
)
from tests import factory
from tests.factory import day, run

BASELINE_VALUES = {
    "planned_quantity": 100,
    "actual_quantity": 90,
    "standard_material_usage": 100,
    "material_waste": 10,
    "rejected_units": 4,
    "rework_units": 2,
    "rework_cost": 80,
    "downtime_hrs": 2,
    "maintenance_cost": 150,
    "energy_cost": 450,
    "overtime_hours": 1,
    "overtime_cost": 300,
}
HIGH_COST_VALUES = {
    **BASELINE_VALUES,
    "actual_quantity": 110,
    "material_cost": 9000,
    "downtime_reason": "Breakdown",
}
RUNS = [
    run(
        **BASELINE_VALUES,
        run_date=date(2025, 6, 30),
        material_cost=1200,
        downtime_reason="Breakdown",
    ),
    run(
        **BASELINE_VALUES,
        run_date=date(2025, 1, 1),
        material_cost=1206,
        downtime_reason="Breakdown",
    ),
    run(**BASELINE_VALUES, run_date=date(2025, 4, 1), material_cost=1202),
    run(
        **BASELINE_VALUES,
        run_date=date(2025, 12, 29),
        material_cost=1204,
        downtime_reason="Maintenance",
    ),
    run(
        machine_id=2,
        planned_quantity=100,
        actual_quantity=30,
        standard_material_usage=100,
        material_cost=900,
    ),
    run(**HIGH_COST_VALUES, machine_id=3),
    run(**HIGH_COST_VALUES, machine_id=4),
    run(
        machine_id=5,
        standard_material_usage=100,
        material_cost=2845,
        rejected_units=1,
        downtime_hrs=3,
    ),
]


def collect_column(df, name, by="production_id"):
    return [row[name] for row in df.orderBy(by).collect()]


@pytest.fixture(scope="module")
def priced(spark):
    return factory.make_priced_runs_df(spark, RUNS)


def test_leakage_categories_zero_floors_and_calendar_columns(spark):
    rows = (
        leakage.run_leakage(factory.runs(spark, RUNS))
        .orderBy("production_id")
        .collect()
    )
    assert [rows[0][name] for name in LEAKAGE_CATEGORIES.values()] == [
        200,
        550,
        300,
        100,
        100,
        400,
    ]
    assert [rows[4][name] for name in LEAKAGE_CATEGORIES.values()] == [0] * 6
    assert [row.total_leakage for row in rows] == [
        1650,
        1656,
        1652,
        1654,
        0,
        9550,
        9550,
        2450,
    ]
    assert (rows[0].lost_prod, rows[5].lost_prod) == (500, -500)
    assert (rows[3].month, rows[3].week, rows[3].day_of_week) == (
        "2025-12",
        1,
        "Monday",
    )


def test_zero_floor_propagates_null_cost(spark):
    row = factory.make_priced_runs_df(spark, [run(5.0, energy_cost=None)]).first()
    assert (row.energy_leakage, row.quality_leakage, row.total_leakage) == (
        None,
        5,
        None,
    )


def test_rates_are_configurable(spark):
    repriced = leakage.with_leakage(
        factory.runs(spark, RUNS[:1]), Rates(downtime_hour=-1e-3, material=12)
    )
    assert repriced.first().total_leakage == approx(1650 - 400 - 0.002 - 200)


def test_priority_scores_and_levels(priced):
    scored = priority.with_priority(priced)
    assert collect_column(scored, "trend_score") == approx(
        [70, 58, 58, 50, 50, 50, 50, 50]
    )
    assert collect_column(scored, "priority_score") == approx(
        [44.8, 42.448, 36.416, 40.832, 20.4, 66.4, 66.4, 40]
    )
    assert collect_column(scored, "priority_level") == [
        "Medium",
        "Medium",
        "Low",
        "Medium",
        "Low",
        "High",
        "High",
        "Low",
    ]
    assert dict(priority.level_counts(scored).collect()) == {
        "Low": 3,
        "Medium": 3,
        "High": 2,
        "Critical": 0,
    }
    assert collect_column(
        priority.filter_by_levels(scored, ["High", "Critical"]), "production_id"
    ) == [5, 6]


def test_runs_can_be_rescored_with_different_weights(priced):
    impact_only = Scoring(
        impact_weight=1, frequency_weight=0, trend_weight=0, preventability_weight=0
    )
    rescored = priority.with_priority(priority.with_priority(priced), impact_only)
    assert collect_column(rescored, "priority_score") == approx(
        [33, 33.12, 33.04, 33.08, 0, 100, 100, 49]
    )


def test_filter_by_levels_rejects_unknown_level(priced):
    with pytest.raises(ValueError, match="critical"):
        priority.filter_by_levels(priced, ["critical"])


def test_level_bins_are_right_closed_at_nine_decimals(spark):
    expected = {
        -1.0: None,
        4e-10: None,
        6e-10: "Low",
        40 + 4e-10: "Low",
        40 + 6e-10: "Medium",
        80.0: "High",
        101.0: None,
    }
    scores = spark.createDataFrame(
        [(score,) for score in expected], "priority_score double"
    )
    assert (
        dict(scores.withColumn("level", priority_level(Scoring())).collect())
        == expected
    )


def test_level_ties_resolve_to_lower_severity(spark):
    problems = spark.createDataFrame(
        [
            (1, "Critical"),
            (1, "High"),
            (2, None),
            (3, "Critical"),
            (3, "Critical"),
            (3, "Low"),
        ],
        "machine_id bigint, priority_level string",
    ).selectExpr(
        "*",
        "1 product_id",
        "'Night' shift",
        "'Jam' downtime_reason",
        "1D total_leakage",
        "1D priority_score",
    )
    assert collect_column(
        actions.problem_table(problems), "priority_level", "machine_id"
    ) == ["High", "Low", "Critical"]


def test_null_level_run_is_recoverable_in_bi_measures_but_not_in_executive_kpis(spark):
    scored = priority.with_priority(
        cascade.with_cascade(factory.make_priced_runs_df(spark, [run(-10_000.0)]))
    )
    assert summaries.executive_kpis(scored).first().recoverable_savings == 0
    assert measures.compute_measures(
        scored, [()]
    ).first().recoverable_savings == approx(-3000)


def test_measures_accept_arbitrary_grouping_sets(priced):
    scored = priority.with_priority(cascade.with_cascade(priced))
    totals_df = measures.compute_measures(scored, [["downtime_reason"], []]).select(
        "downtime_reason", "total_leakage"
    )
    assert dict(totals_df.collect()) == {
        None: 28162,
        "Breakdown": 22406,
        "Setup": 4102,
        "Maintenance": 1654,
    }


def test_top_sources_include_ties_at_cutoff(priced):
    assert collect_column(
        measures.top_sources(priced, count=1), "machine_id", "machine_id"
    ) == [3, 4]
    assert collect_column(
        summaries.top_machines(priced, count=1), "machine_id", "place"
    ) == [3]


def test_rules_apply_only_when_effect_is_observed(priced):
    assert collect_column(cascade.run_impacts(priced), "indirect_loss") == approx(
        [349.2] * 4 + [0, 349.2, 349.2, 30]
    )


def test_tied_machines_get_average_rank(priced):
    assert collect_column(
        cascade.rank_machines(cascade.run_impacts(priced)), "cascade_rank", "machine_id"
    ) == [3, 5, 1.5, 1.5, 4]


def test_unpriced_runs_have_zero_direct_loss_and_unit_cost_defaults_to_100(spark):
    model = CascadeModel(rules=(CascadeRule("downtime_hrs", "energy_cost", 0.5),))
    row = cascade.run_impacts(factory.runs(spark, RUNS[:1]), model).first()
    assert (row.direct_loss, row.indirect_loss, row.total_cascade_loss) == (0, 100, 100)


def test_single_machine_drilldown(priced):
    impacts = cascade.run_impacts(priced)
    assert collect_column(cascade.machine_records(impacts, 1), "production_id") == [
        0,
        1,
        2,
        3,
    ]
    assert tuple(cascade.machine_breakdown(impacts, 5).first()) == (2450, 30, 2480)
    assert tuple(cascade.machine_breakdown(impacts, 404).first()) == (0, 0, 0)


def test_labels_are_normalized_to_most_frequent_spelling(spark):
    raw_labels = [
        "No Power",
        "No Power",
        "no  power",
        " NO POWER\u00a0",
        "No Powder",
        "",
        None,
    ]
    runs = factory.runs(spark, [run(downtime_reason=label) for label in raw_labels])
    normalized_df = labels.normalize_labels(runs)
    assert normalized_df.columns == runs.columns
    assert (
        collect_column(normalized_df, "downtime_reason")
        == ["No Power"] * 4 + raw_labels[4:]
    )


def test_variance_decomposition_separates_volume_mix_and_rate(spark):
    units_and_rates = [
        [(10, 1), (10, 3)],
        [(20, 1), (20, 3)],
        [(10, 1), (30, 3)],
        [(10, 2), (30, 3)],
    ]
    rows = [
        run(
            units * rate,
            product_id=product,
            run_date=day(31 * month),
            actual_quantity=units,
            planned_quantity=100,
        )
        for month, products in enumerate(units_and_rates)
        for product, (units, rate) in enumerate(products)
    ]
    decomposition = sorted(
        variance.leakage_bridge(factory.make_priced_runs_df(spark, rows)).collect()
    )
    assert [row[1:] for row in decomposition] == [
        (40, 40, 0, 0, 80),
        (80, 0, 20, 0, 100),
        (100, 0, 0, 10, 110),
    ]


def test_shift_rotation_savings_control_for_product_mix(spark):
    low_reject_run = run(actual_quantity=100, rejected_units=1)
    high_reject_run = run(product_id=2, actual_quantity=100, rejected_units=9)
    rows = (
        [low_reject_run] * 30
        + [high_reject_run] * 10
        + [{**high_reject_run, "shift": "Night", "overtime_cost": 7}] * 20
    )
    assert scenarios.shift_rotation_savings(factory.runs(spark, rows)).collect() == [
        ("Night", 2000, 140, 0, 140)
    ]


def test_currency_and_percent_formatting(spark):
    df = spark.createDataFrame([(1234567.891, 12.34)], "amount double, share double")
    formatted_df = df.select(
        formatting.format_currency("amount"),
        formatting.format_currency("amount", 2, "$"),
        formatting.format_percent("share"),
    )
    assert tuple(formatted_df.first()) == ("₹1,234,568", "$1,234,567.89", "12.3%")
