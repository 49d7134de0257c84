from pytest import approx

from plantloss import CascadeModel
from plantloss.operators import rule_sets
from plantloss.queries import cascade
from tests import factory
from tests.compare import assert_tables_equal, run_sql

RULES = [
    ("loop", "downtime_hrs", "overtime_hours", 0.5),
    ("loop", "downtime_hrs", "overtime_hours", 0.5),
    ("loop", "overtime_hours", "rework_units", 0.3),
    ("loop", "rework_units", "rework_units", 0.2),
    ("loop", "rework_units", "downtime_hrs", 0.4),
]


def brute_force_cascade_loss(run, measure, units, remaining_hops):
    loss = 0
    for _, cause, effect, coefficient in RULES:
        if remaining_hops and cause == measure and run[effect] > 0:
            loss += units * coefficient * CascadeModel().unit_cost(effect)
            loss += brute_force_cascade_loss(
                run, effect, units * coefficient, remaining_hops - 1
            )
    return loss


def test_multi_hop_losses_match_brute_force_enumeration(spark):
    measure_values = [(2, 1, 3), (2, 1, 0), (-1, 0.5, 4), (3, 2, 1)]
    causes = ["downtime_hrs", "overtime_hours", "rework_units"]
    runs = [factory.run(**dict(zip(causes, values))) for values in measure_values]
    null_measure_run = factory.run(downtime_hrs=9, overtime_hours=9, rework_units=None)
    rules = factory.table(spark, "cascade_rules", factory.make_rule_rows(*RULES))
    row = rule_sets.compute_multi_hop_losses(
        factory.runs(spark, [*runs, null_measure_run]), rules
    ).first()
    expected = [
        sum(
            brute_force_cascade_loss(run, cause, run[cause], hops)
            for run in runs
            for cause in causes
        )
        for hops in (1, 10)
    ]
    assert [row.first_hop_loss, row.all_hop_loss] == approx(expected)


def test_rule_sets_split_across_multiple_passes_match_sql(spark, awkward, monkeypatch):
    monkeypatch.setattr(rule_sets, "SETS_PER_PASS", 2)
    assert_tables_equal(
        cascade.cascade_custom_rules(spark, awkward),
        run_sql(cascade.CASCADE_CUSTOM_RULES_SQL, awkward),
    )


def test_invalid_rules_are_logged(spark, caplog):
    invalid_rules = [
        ("draft", "Downtime_Hrs", "rework_units", 1.0),
        ("draft", "downtime_hrs", "machine_id", 1.0),
    ]
    rule_sets.log_invalid_rules(
        factory.table(
            spark, "cascade_rules", factory.make_rule_rows(*RULES, *invalid_rules)
        )
    )
    assert sorted(caplog.messages) == [
        "ignoring rule 5 of 'draft', Downtime_Hrs -> rework_units: cause is not a measure",
        "ignoring rule 6 of 'draft', downtime_hrs -> machine_id: effect is not a measure",
    ]
