"""Test models against their defining equations, holdout data and synthetic runs with known structure."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from plantloss.models import (
    breakdown,
    cascade_rules,
    effects,
    forecast,
    rejection,
    schedule,
    segments,
    work_orders,
)
from plantloss.operators import maintenance
from plantloss.operators.leakage import with_leakage
from plantloss.queries import estimates
from plantloss.queries.inputs import read_priced
from plantloss.sources.tables import read_runs, read_table
from tests import factory
from tests.compare import assert_tables_equal
from tests.factory import day, run


@pytest.fixture(scope="module")
def medium(data_root):
    return str(data_root / "sf0.01")


def area_under_curve(predictions):
    positives = predictions.risk[predictions.is_breakdown].to_numpy()
    negatives = predictions.risk[~predictions.is_breakdown].to_numpy()
    return (positives[:, None] > negatives).mean()


def is_recent(runs, days):
    return F.datediff(F.lit(runs.agg(F.max("run_date")).first()[0]), "run_date") < days


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_root_cause_effects_satisfy_ridge_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    id_columns = {name: f"{name}_id" for name in ("machine", "product", "supplier")}
    runs = (
        read_priced(spark, data_dir)
        .select(*id_columns.values(), "total_leakage")
        .dropna()
        .toPandas()
    )
    fitted = estimates.leakage_root_cause_effects(spark, data_dir).toPandas()
    fitted = fitted.set_index(["dimension", "member_id"]).sort_index()
    run_effects = {
        name: runs[column].map(fitted.effect[name])
        for name, column in id_columns.items()
    }
    residuals = (
        runs.total_leakage - runs.total_leakage.mean() - sum(run_effects.values())
    )
    for name, column in id_columns.items():
        member_stats = runs.groupby(column).total_leakage.agg(["size", "mean"])
        expected = (residuals + run_effects[name]).groupby(runs[column]).sum() / (
            member_stats["size"] + 25
        )
        assert fitted.loc[name][["run_count", "avg_leakage"]].to_numpy() == approx(
            member_stats.to_numpy()
        )
        assert fitted.effect[name].to_numpy() == approx(
            expected.to_numpy(), abs=0.002 * runs.total_leakage.std(ddof=0)
        )


def test_effects_without_broadcast_match_closed_form_ridge_solution(spark):
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({"a": rng.integers(3, size=80), "b": rng.integers(2, size=80)})
    rows["y"] = 3.0 * rows.a - rows.b + rng.normal(size=80)
    design = pd.get_dummies(rows[["a", "b"]].astype(str)).to_numpy(float)
    expected = np.linalg.solve(
        design.T @ design + 2 * np.eye(5), design.T @ (rows.y - rows.y.mean())
    )
    fitted = effects.fit_effects(
        spark.createDataFrame(rows),
        "y",
        {"a": "a", "b": "b"},
        2,
        0,
        max_broadcast_members=0,
    )
    assert [row.effect for row in sorted(fitted.collect())] == approx(
        expected, abs=1e-5
    )


def test_constant_leakage_has_zero_effects(spark):
    fitted = effects.leakage_root_causes(
        factory.make_priced_runs_df(
            spark, [run(0.1, machine_id=n % 3) for n in range(10)]
        )
    )
    assert [row.effect for row in fitted.collect()] == [0] * 5


def test_rejection_model_beats_mean_baseline_on_holdout(spark, medium):
    predictions = estimates.rejection_rate_model(spark, medium).toPandas()
    errors = (
        predictions[["predicted_rate", "baseline_rate"]]
        .sub(predictions.rejection_rate, axis=0)
        .abs()
        .mean()
    )
    assert len(predictions) >= 1000
    assert errors.predicted_rate <= 0.85 * errors.baseline_rate


def test_rejection_model_scores_every_test_run_without_target_leakage(spark, awkward):
    runs = read_runs(spark, awkward)
    is_test = is_recent(runs, 90) & F.isnotnull("rejection_rate")
    perturbed_df = runs.withColumn(
        "rejection_rate", F.when(is_test, 0.9).otherwise(F.col("rejection_rate"))
    )
    predictions = rejection.backtest(runs).drop("rejection_rate")
    assert_tables_equal(
        rejection.backtest(perturbed_df).drop("rejection_rate"), predictions
    )
    in_range_df = predictions.where("predicted_rate BETWEEN 0 AND 1")
    assert_tables_equal(
        in_range_df.select("production_id"), runs.where(is_test).select("production_id")
    )


def test_breakdown_risk_meets_auc_and_calibration_targets_on_holdout(spark, medium):
    risks = estimates.breakdown_risk(spark, medium).toPandas()
    assert len(risks) >= 1000
    assert area_under_curve(risks) >= 0.62
    assert risks.risk.mean() == approx(risks.is_breakdown.mean(), abs=0.1)


def test_breakdown_risk_is_robust_to_many_duplicate_runs(spark, medium):
    runs = read_runs(spark, medium)
    template_df = factory.runs(
        spark, [run(5000.0, run_date=day(200), downtime_reason="Breakdown")]
    )
    skewed_df = runs.union(
        template_df.withColumn(
            "production_id", F.expr("explode(sequence(-500000L, -1))")
        )
    )
    risks = breakdown.backtest(
        skewed_df, read_table(spark, medium, "dim_machine")
    ).toPandas()
    assert area_under_curve(risks) >= 0.62
    assert risks.risk.mean() == approx(risks.is_breakdown.mean(), abs=0.1)


def test_features_count_all_runs_of_high_volume_days(spark):
    rows = [
        *[run(downtime_reason="Breakdown")] * 500,
        *[run(run_date=day(1))] * 80,
        run(run_date=day(2)),
    ]
    machine_days_df = maintenance.machine_days(factory.runs(spark, rows))
    features = breakdown._build_features(
        machine_days_df, factory.table(spark, "dim_machine", []), base_rate=0.5
    )
    assert features.where(F.col("run_date") == day(2)).first().proneness == approx(
        np.log((500 + 10) / (80 + 10))
    )


def test_models_meet_accuracy_targets_at_earlier_cutoff(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    runs = read_runs(spark, data_dir)
    runs = runs.where(~is_recent(runs, 240))
    risks = breakdown.backtest(
        runs, read_table(spark, data_dir, "dim_machine")
    ).toPandas()
    assert area_under_curve(risks) >= 0.62 and risks.risk.mean() == approx(
        risks.is_breakdown.mean(), abs=0.1
    )
    rates = rejection.backtest(runs).toPandas()
    errors = (
        rates[["predicted_rate", "baseline_rate"]]
        .sub(rates.rejection_rate, axis=0)
        .abs()
        .mean()
    )
    assert errors.predicted_rate <= 0.85 * errors.baseline_rate
    forecasts = forecast.forecast_leakage(with_leakage(runs)).toPandas()
    errors = (
        forecasts[["backtest_forecast", "naive_forecast"]]
        .sub(forecasts.actual_leakage, axis=0)
        .abs()
        .sum()
    )
    assert errors.backtest_forecast <= 0.97 * errors.naive_forecast


def test_breakdown_risk_scores_every_test_run_without_same_day_target_leakage(
    spark, awkward
):
    runs = read_runs(spark, awkward)
    machines = read_table(spark, awkward, "dim_machine")
    perturbed_reason = F.when(is_recent(runs, 1), "Breakdown").otherwise(
        F.col("downtime_reason")
    )
    risks = breakdown.backtest(runs, machines).drop("is_breakdown")
    assert_tables_equal(
        breakdown.backtest(
            runs.withColumn("downtime_reason", perturbed_reason), machines
        ).drop("is_breakdown"),
        risks,
    )
    holdout_df = (
        runs.where(is_recent(runs, 90)).select("production_id", "machine_id").dropna()
    )
    assert_tables_equal(risks.where("risk BETWEEN 0 AND 1").drop("risk"), holdout_df)


def test_models_handle_minimal_or_empty_training_data(spark):
    machines = factory.table(spark, "dim_machine", [])
    holdout_only_df = factory.runs(spark, [run(rejection_rate=0.1)])
    assert rejection.backtest(holdout_only_df).collect() == [(0, 0.1, None, None)]
    assert breakdown.backtest(holdout_only_df, machines).collect() == [
        (0, 1, False, None)
    ]
    no_breakdown_rows = [run(), run(run_date=day(100))]
    assert (
        breakdown.backtest(factory.runs(spark, no_breakdown_rows), machines)
        .first()
        .risk
        == 0
    )
    one_training_day_df = factory.runs(
        spark, [*no_breakdown_rows, run(downtime_reason="Breakdown")]
    )
    assert breakdown.backtest(one_training_day_df, machines).first().risk == approx(
        0.5, abs=0.01
    )


def test_forecast_beats_naive_baseline(spark, data_root):
    forecasts = estimates.leakage_forecast(spark, str(data_root / "sf0.1")).toPandas()
    errors = (
        forecasts[["backtest_forecast", "naive_forecast"]]
        .sub(forecasts.actual_leakage, axis=0)
        .abs()
        .sum()
    )
    assert len(forecasts) >= 100
    assert errors.backtest_forecast <= 0.97 * errors.naive_forecast


def test_forecast_handles_steady_shifted_retired_and_negative_leakage_machines(spark):
    steady = [run(10.0, run_date=day(n)) for n in range(200)]
    shifted = [
        run(10.0 if n < 172 else 99.0, machine_id=2, run_date=day(n))
        for n in range(200)
    ]
    retired = [run(10.0, machine_id=3, run_date=day(n)) for n in range(60)]
    edge_cases = [
        run(-5.0, machine_id=4),
        run(None, machine_id=5),
        run(machine_id=6, run_date=day(172)),
        run(run_date=None),
    ]
    priced = factory.make_priced_runs_df(spark, steady + shifted + retired + edge_cases)
    forecasts = {
        row.machine_id: row[1:] for row in forecast.forecast_leakage(priced).collect()
    }
    assert forecasts[1] == approx((280, 280, 280, 280), rel=0.03)
    assert (
        forecasts[2][:3] == approx((28 * 99, 280, forecasts[1][2]))
        and forecasts[2][3] > 2 * forecasts[1][3]
    )
    assert forecasts[3] == approx((0, 0, 0, 0), abs=0.01)
    assert forecasts[4] == forecasts[5] == (0, 0, 0, 0)
    assert 6 not in forecasts


def test_forecast_tracks_upward_level_shift_of_any_size(spark):
    levels = [280, 2772, 2828, 28_000]
    rows = [
        run(280 if period < 7 else level, machine_id=level, run_date=day(28 * period))
        for level in levels
        for period in range(10)
    ]
    forecasts = dict(
        forecast.forecast_leakage(factory.make_priced_runs_df(spark, rows))
        .select("machine_id", "next_forecast")
        .collect()
    )
    gains = [
        (forecasts[level] - forecasts[280]) / (level - 280) for level in levels[1:]
    ]
    assert gains == approx([gains[0]] * 3) and gains[0] > 0.3


def test_segments_converge_and_recover_true_clusters_for_many_machines(spark):
    rng = np.random.default_rng(1)
    cost_columns = ["material_cost", "overtime_cost", "energy_cost", "maintenance_cost"]
    true_labels = [0] * 3000 + [1] * 300 + [2] * 60 + [3] * 8
    rows = [
        run(
            machine_id=machine_id,
            **dict(zip(cost_columns, rng.uniform(0, 5, 4) + 100 * np.eye(4)[label])),
        )
        for machine_id, label in enumerate(true_labels)
    ]
    priced = factory.make_priced_runs_df(spark, rows)
    assignments = (
        segments.loss_segments(priced)
        .toPandas()
        .sort_values("machine_id")
        .assign(planted=true_labels)
    )
    shares = assignments[segments.SHARE_COLUMNS]
    deviations = {
        by: shares - shares.groupby(assignments[by]).transform("mean")
        for by in ("segment", "planted")
    }
    inertia = {
        by: np.square(residuals.to_numpy()).sum()
        for by, residuals in deviations.items()
    }
    distances = np.linalg.norm(
        shares.to_numpy()[:, None]
        - shares.groupby(assignments.segment).mean().to_numpy(),
        axis=2,
    )
    assert len(shares.drop_duplicates()) == len(true_labels) and set(
        assignments.segment
    ) == {0, 1, 2, 3}
    assert (
        inertia["segment"] <= 1.3 * inertia["planted"]
        and (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95
    )
    assert len(assignments[["planted", "segment"]].drop_duplicates()) == 4
    with pytest.raises(RuntimeError, match="settled"):
        segments.loss_segments(priced, max_passes=1)


def test_machines_are_assigned_to_nearest_centroid(spark, data_root):
    rows = estimates.machine_loss_segments(spark, str(data_root / "sf0.1")).toPandas()
    shares = rows[segments.SHARE_COLUMNS].to_numpy()
    centroids = rows.groupby("segment")[segments.SHARE_COLUMNS].mean().to_numpy()
    assert shares.sum(axis=1) == approx(1) and len(centroids) == 4
    assert (
        np.linalg.norm(shares[:, None] - centroids, axis=2).argmin(axis=1)
        == rows.segment
    ).mean() >= 0.95


def test_segment_count_does_not_exceed_distinct_loss_profiles(spark):
    rows = [
        run(1.0),
        run(7.0, machine_id=2),
        run(-3.0, machine_id=3, energy_cost=2),
        run(-3.0, machine_id=4),
    ]
    assignments = dict(
        segments.loss_segments(factory.make_priced_runs_df(spark, rows))
        .select("machine_id", "segment")
        .collect()
    )
    assert (
        assignments.keys() == {1, 2, 3}
        and assignments[1] == assignments[2]
        and {assignments[1], assignments[3]} == {0, 1}
    )


def make_ordered_loss_events(spark, *measures):
    events = [
        {
            "event_id": 0,
            "production_id": run_id,
            "measure": measure,
            "started_at": datetime(2025, 1, 1, hour),
        }
        for run_id in range(30)
        for hour, measure in enumerate(measures)
    ]
    return factory.table(spark, "loss_events", events)


def collect_verdicts(findings):
    return {
        (row.cause, row.effect): row.verdict
        for row in findings.where("verdict != 'unsupported'").collect()
    }


def test_discovery_finds_direct_links_but_not_confounded_or_transitive_links(spark):
    rng = np.random.default_rng(4)
    rows = []
    for machine_id in rng.integers(40, size=4000).tolist():
        quantity = int(rng.integers(50, 500))
        noise = rng.normal(size=5)
        downtime = machine_id / 4 + noise[0]
        overtime = 0.5 * downtime + noise[1]
        measures = {
            "downtime_hrs": downtime,
            "maintenance_cost": 10 * machine_id + noise[2],
            "overtime_hours": overtime,
            "material_waste": quantity / 10 + noise[3],
            "energy_consumption_kwh": quantity + 3 * overtime + noise[4],
        }
        unrelated_nulls = dict.fromkeys(
            ["fuel_consumption", "supplier_id"] if quantity % 2 else []
        )
        rows.append(
            run(
                machine_id=machine_id,
                planned_quantity=quantity,
                **measures,
                **unrelated_nulls,
            )
        )
    events = make_ordered_loss_events(
        spark, "downtime_hrs", "overtime_hours", "energy_consumption_kwh"
    )
    findings = cascade_rules.discover_rules(factory.runs(spark, [*rows, {}]), events)
    supported = findings.where("verdict != 'unsupported'")[
        "cause", "effect", "coefficient", "run_count", "verdict"
    ]
    assert sorted(supported.collect()) == [
        ("downtime_hrs", "overtime_hours", approx(0.5, abs=0.05), 4000, "confirmed"),
        (
            "overtime_hours",
            "energy_consumption_kwh",
            approx(3, abs=0.05),
            4000,
            "proposed",
        ),
    ]
    assert [rule.cause for rule in cascade_rules.supported_rules(findings)] == [
        "downtime_hrs",
        "overtime_hours",
    ]


def test_discovery_does_not_confirm_reversed_link_or_mismatched_coefficient(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(1000):
        rejects, (downtime, *noise) = int(rng.integers(20)), rng.normal(size=3)
        effect_values = {
            "overtime_hours": rejects / 4 + noise[0],
            "maintenance_cost": 11 * downtime + noise[1],
        }
        rows.append(
            run(
                machine_id=i % 20,
                rejected_units=rejects,
                downtime_hrs=downtime,
                **effect_values,
            )
        )
    runs = factory.runs(spark, rows)
    assert collect_verdicts(cascade_rules.discover_rules(runs)) == {
        ("overtime_hours", "rejected_units"): "associated",
        ("downtime_hrs", "maintenance_cost"): "associated",
    }
    events = make_ordered_loss_events(
        spark, "downtime_hrs", "maintenance_cost", "rejected_units", "overtime_hours"
    )
    assert collect_verdicts(cascade_rules.discover_rules(runs, events)) == {
        ("overtime_hours", "rejected_units"): "reversed",
        ("rejected_units", "overtime_hours"): "proposed",
        ("downtime_hrs", "maintenance_cost"): "contradicted",
    }


def test_discovery_supports_no_rules_on_empty_input(spark, empty):
    assert (
        cascade_rules.supported_rules(estimates.cascade_rule_evidence(spark, empty))
        == ()
    )


def test_schedule_interval_matches_brute_force_optimum(spark):
    runs_per_day = 20
    wear_rate = 1 / 20
    breakdown_cost = 100
    service_cost = 5000
    rows = []
    for day_offset in range(120):
        age = day_offset % 20
        breakdown_run = run(
            run_date=day(day_offset),
            downtime_reason="Breakdown",
            maintenance_cost=breakdown_cost,
        )
        rows += [breakdown_run] * age + [run(run_date=day(day_offset))] * (
            runs_per_day - age
        )
        if age == 0:
            rows[-1] = run(
                run_date=day(day_offset),
                downtime_reason="Maintenance",
                maintenance_cost=service_cost,
            )
    machine = {"installation_date": day(0), "maintenance_interval_days": 20}
    machines = factory.table(spark, "dim_machine", [{"machine_id": 1, **machine}])

    def daily_loss(interval):
        return (
            service_cost
            + sum(
                runs_per_day * wear_rate * age * breakdown_cost
                for age in range(interval)
            )
        ) / interval

    best_interval = min(range(7, 366), key=daily_loss)
    plan = sorted(
        schedule.plan_services(
            factory.make_priced_runs_df(spark, rows), machines
        ).collect()
    )
    assert [row.service_date for row in plan] == [
        day(n) for n in range(120, 210, best_interval)
    ]
    assert plan[0].daily_saving == approx(daily_loss(20) - daily_loss(best_interval))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_schedule_assigns_future_service_date_to_every_machine(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    runs = read_runs(spark, data_dir)
    machines = read_table(spark, data_dir, "dim_machine")
    today = runs.agg(F.max("run_date")).first()[0]
    first_services = estimates.maintenance_schedule(spark, data_dir).where(
        "service_no = 1"
    )
    plan = {row.machine_id: row for row in first_services.collect()}
    machine_ids_df = (
        runs.select("machine_id")
        .union(machines.select("machine_id"))
        .dropna()
        .distinct()
    )
    assert plan.keys() == {row.machine_id for row in machine_ids_df.collect()}
    assert all(
        row.service_date > today and (row.daily_saving or 0) > -1e-9
        for row in plan.values()
    )
    for due in maintenance.service_due_dates(runs, machines).collect():
        planned = plan[due.machine_id]
        assert planned.last_service == due.last_service
        if due.due_date and not planned.is_idle:
            interval_delta = planned.interval_days - planned.registered_interval
            assert (planned.service_date - today).days == max(
                1, (due.due_date - today).days + interval_delta
            )


def test_schedule_includes_active_unregistered_machine_and_reports_zero_saving_for_idle_machine(
    spark,
):
    def make_daily_runs(machine_id, day_offset):
        reasons = (
            ["Maintenance"]
            if day_offset % 10 == 0
            else ["Breakdown"] * (day_offset % 10) + ["Setup"] * 5
        )
        costs = {"Maintenance": 500, "Breakdown": 900, "Setup": 0}
        base_run = run(machine_id=machine_id, run_date=day(day_offset))
        return [
            base_run | {"downtime_reason": reason, "maintenance_cost": costs[reason]}
            for reason in reasons
        ]

    rows = [
        row
        for day_offset in range(40)
        for row in make_daily_runs(1, day_offset) + make_daily_runs(9, 300 + day_offset)
    ]
    machines = factory.table(
        spark, "dim_machine", [{"machine_id": 1, "maintenance_interval_days": 90}]
    )
    idle, *active = sorted(
        schedule.plan_services(
            factory.make_priced_runs_df(spark, rows), machines
        ).collect()
    )
    assert (idle.machine_id, idle.is_idle, idle.daily_saving, idle.service_date) == (
        1,
        True,
        0,
        day(339 + 365),
    )
    assert [(row.machine_id, row.service_date) for row in active] == [
        (9, day(n)) for n in range(340, 430, 7)
    ]


def test_work_orders_fill_available_slots_in_priority_order(spark):
    # Each tuple is (machine ID, last service day, interval in days, daily wear cost). Today is day 100.
    machine_specs = [
        (1, 50, 10, 1.0),
        (2, 50, 10, 5.0),
        (3, 50, 10, 9.0),
        (4, 100, 8, 1.0),
        (5, 100, 8, 2.0),
        (6, 50, 10, 0.0),
    ]
    intervals = spark.createDataFrame(
        [
            (machine_id, day(last_service), None, day(100), days, cost, cost == 0)
            for machine_id, last_service, days, cost in machine_specs
        ],
        "machine_id long, last_service date, installation_date date, today date, interval_days int,"
        " daily_wear_cost double, is_idle boolean",
    )
    service_log = [
        {"machine_id": 3, "service_date": day(95)},
        {"machine_id": 2, "service_date": day(4000)},
    ]
    shifts = [
        (1, 100, 9),
        (1, 101, 1),
        (2, 101, -1),
        (1, 102, None),
        (2, 103, 4),
        (1, 106, 1),
        (2, 108, 1),
    ]
    calendar = [
        {"crew_id": crew_id, "work_date": day(day_offset), "slots": slots}
        for crew_id, day_offset, slots in shifts
    ]
    orders = work_orders.assign_crews(
        intervals,
        factory.table(spark, "service_log", service_log),
        factory.table(spark, "crew_calendar", calendar),
    )
    assert sorted(
        orders.select(
            "machine_id", "due_date", "work_date", "crew_id", "days_late"
        ).collect()
    ) == [
        (1, day(101), day(103), 2, 2),
        (2, day(101), day(101), 1, 0),
        (3, day(105), day(106), 1, 1),
        (4, day(108), None, None, None),
        (5, day(108), day(108), 2, 0),
    ]
