"""Test reports on five synthetic runs against hand-computed values, covering nulls, zeros, ties and unmatched keys."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from plantloss import queries
from plantloss.operators import onsets, priority
from plantloss.operators.cascade import run_impacts
from plantloss.schemas import MEASURE_COLUMNS
from tests import factory
from tests.factory import day, run

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)
DOWNTIME_ONLY_MEASURES = dict.fromkeys(MEASURE_COLUMNS) | {"downtime_hrs": 3}

# Leakage = 20 + 50 + 0 + 0 + 50 + 200 = 320; indirect loss = 177.1.
FIRST_RUN = {
    **run(
        40,
        downtime_reason="Breakdown",
        planned_quantity=10,
        actual_quantity=10,
        production_time_hrs=2,
    ),
    **dict(
        standard_material_usage=10,
        actual_material_usage=12,
        material_waste=2,
        material_cost=120,
    ),
    **dict(
        rejected_units=2,
        rejection_rate=0.2,
        rework_units=1,
        downtime_hrs=1,
        maintenance_cost=5,
    ),
    **dict(
        energy_consumption_kwh=10,
        energy_cost=15,
        overtime_hours=1,
        overtime_cost=20,
        total_production_cost=500,
    ),
}
# Leakage = 0 + 65 + 10 + 100 + 0 + 400 = 575; indirect loss = 180.2.
SECOND_RUN = {
    **run(
        run_date=day(40), supplier_id=2, shift="Night", downtime_reason="Maintenance"
    ),
    **dict(
        planned_quantity=10,
        actual_quantity=5,
        production_time_hrs=1,
        downtime_hrs=2,
        maintenance_cost=105,
    ),
    **dict(
        standard_material_usage=5,
        actual_material_usage=4,
        material_waste=-1,
        material_cost=40,
    ),
    **dict(
        energy_consumption_kwh=5,
        energy_cost=25,
        overtime_hours=3,
        overtime_cost=60,
        total_production_cost=700,
    ),
}
# Leakage ties with the first two runs combined; the machine and supplier IDs are missing from the dimension tables.
TIED_RUN = run(
    895,
    run_date=day(100),
    machine_id=9,
    product_id=2,
    supplier_id=9,
    shift="Night",
    department="Coating",
)
RUNS = [
    FIRST_RUN,
    SECOND_RUN,
    {**TIED_RUN, "rejection_rate": 0.1},
    run(run_date=day(50), product_id=2, department=None, downtime_reason="Breakdown")
    | DOWNTIME_ONLY_MEASURES,
    {"machine_id": 2, "operator_id": 1, "department": "Paint"},
]

EXPECTED = {
    "total_production_cost": [(1200,)],
    "monthly_category_variance": [
        (JANUARY, 100, 120, 20, 20, 70, 50, 15, 15, 0),
        (FEBRUARY, 100, 40, -60, 20, 85, 65, 15, 25, 10),
        (APRIL, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ],
    "loss_making_machines": [
        (1, 1200, 110, 40, 15, 765),
        (2, None, None, None, None, None),
    ],
    "supplier_material_variance": [
        ("Alder", 100, 120, 20, 0.2),
        ("Birch", 50, 40, -10, 0),
    ],
    "shift_performance": [
        ("Morning", 1, 20, 0.2, 4),
        ("Night", 0.5, 60, 0.05, 2),
        (None, None, None, None, None),
    ],
    "product_rejection_rework": [("Hinge", 2, 935, 0.1)],
    "department_energy_variance": [
        ("Turning", 15, 12, 3, 40),
        ("Coating", 0, 0, 0, 0),
        ("Paint", None, None, None, None),
        (None, None, None, None, None),
    ],
    "monthly_overtime": [
        (JANUARY, 1, 20),
        (FEBRUARY, 3, 60),
        (APRIL, 0, 0),
        (None, None, None),
    ],
    "department_gross_leakage": [
        ("Turning", 840),
        ("Coating", 895),
        ("Paint", None),
        (None, None),
    ],
    "leakage_moving_average": [
        (JANUARY, 420, 420),
        (FEBRUARY, 620, 520),
        (APRIL, 0, 346.66667),
        (None, None, 310),
    ],
    "leakage_by_category": [
        ("Material", 20, 20 / 2390),
        ("Labor", 115, 115 / 2390),
        ("Energy", 10, 10 / 2390),
        ("Maintenance", 100, 100 / 2390),
        ("Quality", 945, 945 / 2390),
        ("Downtime", 1200, 1200 / 2390),
    ],
    "monthly_trends": [
        ("2025-01", 320, 0.2, 20),
        ("2025-02", 575, 0, 60),
        ("2025-04", 895, 0.1, 0),
    ],
    "expected_vs_actual": [
        ("Material", 150, 160),
        ("Labor", 40, 155),
        ("Energy", 30, 40),
        ("Maintenance", 10, 110),
    ],
    "leakage_by_shift_and_department": [
        ("shift", "Morning", 320),
        ("shift", "Night", 1470),
        ("department", "Turning", 895),
        ("department", "Coating", 895),
        ("department", "Paint", 0),
    ],
    "machine_performance": [
        (1, 15, 20, 0.75, 110, 6, 250),
        (2, 0, 0, None, 0, 0, 0),
        (9, 0, 0, None, 0, 0, 0),
    ],
    "downtime_by_reason": [("Breakdown", 4), ("Maintenance", 2), ("Setup", 0)],
    "supplier_waste": [(1, 2, 2), (2, -1, 0), (9, 0, 0)],
    "department_energy_kwh": [
        ("Turning", 15, 30, 3),
        ("Coating", 0, 0, 0),
        ("Paint", 0, 0, 0),
    ],
    "shift_productivity": [("Morning", 10, 2, 5, 1), ("Night", 5, 1, 5, 3)],
    "priority_matrix": [(1, 1, 2, 895), (1, 2, 1, 0), (9, 2, 1, 895)],
    "top_machines": [(1, 1, 895), (2, 9, 895), (3, 2, 0)],
    "product_leaderboards": [
        ("leakage", 1, 1, 895),
        ("leakage", 2, 2, 895),
        ("material_variance", 1, 1, 1),
        ("material_variance", 2, 2, 0),
        ("rework", 1, 2, 895),
        ("rework", 2, 1, 40),
    ],
    "top_material_variance": [(1, 1, 15, 16, 1), (2, 2, 0, 0, 0)],
    "top_problems": [
        (
            1,
            9,
            2,
            "Night",
            "Setup",
            895,
            "Low",
            "Optimize setup procedure",
            626.5,
            True,
        ),
        (
            2,
            1,
            1,
            "Night",
            "Maintenance",
            575,
            "Low",
            "Review maintenance schedule",
            402.5,
            True,
        ),
        (
            3,
            1,
            1,
            "Morning",
            "Breakdown",
            320,
            "Low",
            "Schedule preventive maintenance",
            224,
            True,
        ),
        (
            4,
            1,
            2,
            "Morning",
            "Breakdown",
            0,
            "High",
            "Schedule preventive maintenance",
            0,
            False,
        ),
    ],
    "whatif_savings": [
        ("material_waste", 1),
        ("downtime", 180),
        ("rejection", 40),
        ("overtime", 16),
    ],
    "downtime_saving_curve": [(percent, 15.6 * percent) for percent in range(51)],
    "missing_value_profile": [
        *((name, 0, 0) for name in ("machine_id", "operator_id")),
        *(
            (name, 1, 0.2)
            for name in ("run_date", "product_id", "shift", "supplier_id", "department")
        ),
        *((name, 1, 0.2) for name in ("downtime_hrs", "downtime_reason")),
        *((name, 2, 0.4) for name in MEASURE_COLUMNS if name != "downtime_hrs"),
    ],
    "loss_correlations": [
        ("downtime_hrs", "total_leakage", 3, -0.555340),
        ("overtime_hours", "rejection_rate", 3, -0.654654),
    ],
    "root_cause_leaders": [
        ("machine", 1, 2),
        ("product", 1, 0.1),
        ("supplier", 1, 0.2),
    ],
    "shift_uplift": [("Morning", 0, 0), ("Night", 0.5, -0.75), (None, None, None)],
    "quarterly_leakage_growth": [(2025, 1, 895, 0), (2025, 2, 895, 0)],
    "cascade_uplift": [
        (1, 357.3 / 895, 1.5, 1, 0.5),
        (9, 0, 1.5, 2, -0.5),
        (2, None, 3, 3, 0),
    ],
    "financial_impact": [(1790, 357.3, 2147.3, 357.3 / 1790, 1253)],
    "machine_reliability": [(1, 3, 3, 1, 1, 3, 0.5), (9, 0, 0, 0, None, None, None)],
    "maintenance_due_list": [
        (1, day(40), day(70), 30, 1),
        (2, None, None, None, 0),
        (3, None, day(105), 0, 0),
    ],
    "maintenance_effect": [(30, 1, 1, 1, 3)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    machine_schedules = {1: (day(-100), 30), 2: (None, 30), 3: (day(95), 10)}
    data_dir = factory.write_data(
        tmp_path_factory.mktemp("by_hand"),
        fact_production=factory.assign_production_ids(RUNS),
        dim_machine=[
            {
                "machine_id": machine_id,
                "installation_date": installation_date,
                "maintenance_interval_days": interval_days,
            }
            for machine_id, (
                installation_date,
                interval_days,
            ) in machine_schedules.items()
        ],
        dim_product=[
            {"product_id": product_id, "product_name": "Hinge"} for product_id in (1, 2)
        ],
        dim_supplier=[
            {"supplier_id": 1, "supplier_name": "Alder"},
            {"supplier_id": 2, "supplier_name": "Birch"},
        ],
    )
    return side_by_side(
        test_report, lambda name: queries.catalog()[name](spark, data_dir).collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(results, name):
    rows = list(map(tuple, results[name].result()))
    assert len(rows) == len(EXPECTED[name])
    for expected in EXPECTED[name]:
        assert (
            tuple(
                approx(value, rel=1e-5) if type(value) in (int, float) else value
                for value in expected
            )
            in rows
        )


def test_top_critical_issues_breaks_ties_by_production_id(spark):
    rows = [run(None), *[run(None, downtime_reason="Breakdown")] * 49]
    critical_df = priority.top_critical_issues(
        priority.with_priority(factory.make_priced_runs_df(spark, rows))
    )
    assert critical_df.collect() == [
        (rank, rank, 1, 1, "Morning", None, approx(86)) for rank in (1, 2, 3)
    ]


def test_loss_paths_order_by_first_onset_and_break_ties_by_name(spark):
    event_rows = [
        *[(0, "rework_units", 0), (0, "downtime_hrs", 0), (0, "downtime_hrs", 50)],
        *[
            (1, "downtime_hrs", 1),
            (1, "rework_units", 4.5),
            (1, "Rework_Units", -9),
            (1, "overtime_hours", None),
        ],
        *[(2, "rework_units", 7), (77, "rework_units", 0), (None, "rework_units", 0)],
    ]
    events = [
        {"event_id": event_id, "production_id": run_id, "measure": measure}
        | (
            {}
            if minutes is None
            else {"started_at": datetime(2025, 3, 30, 2) + timedelta(minutes=minutes)}
        )
        for event_id, (run_id, measure, minutes) in enumerate(event_rows)
    ]
    impacts_df = run_impacts(
        factory.make_priced_runs_df(
            spark, [run(1.0), run(2.0, machine_id=None), run(None), run(8.0)]
        )
    )
    assert sorted(
        onsets.loss_paths(
            impacts_df, factory.table(spark, "loss_events", events)
        ).collect()
    ) == [
        ("", 1, 1, 8, 0, None),
        ("downtime_hrs>rework_units", 2, 1, 3, 0, 1.75),
        ("rework_units", 1, 1, 0, 0, 0),
    ]
