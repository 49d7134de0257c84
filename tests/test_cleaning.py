"""Tests for the cleaning job on synthetic bad data: label normalization, quarantining and pass-through of valid runs."""

import pytest

from plantloss.operators.labels import LABEL_COLUMNS, label_corrections
from plantloss.plans import cleaning
from plantloss.queries.data_quality import CLEAN_PRODUCTION_TABLE_SQL
from plantloss.schemas import FACT_PRODUCTION
from plantloss.sources.outputs import write_table
from plantloss.sources.tables import read_runs, read_table
from tests import factory
from tests.compare import assert_tables_equal, run_sql
from tests.factory import day, run


def test_normalizes_labels_to_most_frequent_trimmed_spelling(spark):
    reasons = [
        "setup",
        "setup",
        " Setup",
        "Setup\u00a0",
        "\tSetup\r\n",
        "ÉTAU",
        "étau",
        "étau",
        " \n",
        "",
        None,
    ]
    reasons += ["No  Power", "No Power", "No Power", "No Power\u2003"]
    corrections_df = label_corrections(
        factory.runs(
            spark, [run(downtime_reason=reason, shift="SETUP") for reason in reasons]
        )
    )
    assert dict(
        corrections_df.select("downtime_reason", "unified.downtime_reason").collect()
    ) == {
        **dict.fromkeys(["setup", " Setup", "Setup\u00a0", "\tSetup\r\n"], "Setup"),
        "étau": "ÉTAU",
        " \n": None,
        "": None,
    }


def test_assigns_first_matching_status_to_each_run(spark, tmp_path):
    rows = [
        run(5.0, total_production_cost=5, downtime_reason=None),
        run(5.0, total_production_cost=5, downtime_reason=" ", shift="morning "),
        run(5.0, total_production_cost=5, downtime_reason=None, operator_id=2),
        run(-1.0, rejected_units=1),
        run(-1.0, rejected_units=1),
        run(machine_id=2),
        run(None, machine_id=99, downtime_hrs=1e6, shift="MORNING"),
    ]
    machines = [{"machine_id": 2, "installation_date": day(1)}]
    data_dir = factory.write_data(
        tmp_path,
        fact_production=factory.assign_production_ids(rows),
        dim_machine=machines,
    )
    cleaned = cleaning.clean(spark, data_dir, str(tmp_path / "clean"))
    assert dict(
        cleaned.runs.select("production_id", "shift").collect()
    ) == dict.fromkeys([0, 2, 6], "Morning")
    columns = [
        "production_id",
        "status",
        "first_production_id",
        "failed_checks",
        "as_written.shift",
    ]
    assert sorted(cleaned.quarantine.select(*columns).collect()) == [
        (1, "double_booked", 0, [], "morning "),
        (3, "inconsistent", None, ["negative_measure", "rejects_over_output"], None),
        (4, "double_booked", 3, ["negative_measure", "rejects_over_output"], None),
        (5, "inconsistent", None, ["before_installation"], None),
    ]
    assert sorted(cleaning.read_summary(spark, str(tmp_path / "clean")).collect()) == [
        ("double_booked", 2, 9.0),
        ("inconsistent", 2, 4.0),
        ("kept", 3, 10.0),
    ]


def test_cleaning_overwrites_partial_output_and_is_idempotent(spark, awkward, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    for name in ("fact_production.parquet", "quarantined_runs", "cleaning_summary"):
        write_table(spark.range(5), str(first_dir / name))
    (first_dir / "quarantined_runs" / "_temporary" / "0").mkdir(parents=True)
    cleaned = cleaning.clean(spark, awkward, str(first_dir))
    assert_tables_equal(cleaned.account(), run_sql(CLEAN_PRODUCTION_TABLE_SQL, awkward))
    all_runs_df = cleaned.runs.union(cleaned.quarantine.select(*FACT_PRODUCTION.names))
    assert_tables_equal(
        all_runs_df.drop(*LABEL_COLUMNS), read_runs(spark, awkward).drop(*LABEL_COLUMNS)
    )

    write_table(
        read_table(spark, awkward, "dim_machine"),
        str(first_dir / "dim_machine.parquet"),
    )
    recleaned = cleaning.clean(spark, str(first_dir), str(second_dir))
    assert recleaned.quarantine.isEmpty()
    assert_tables_equal(recleaned.runs, cleaned.runs)


def test_cleaning_refuses_to_overwrite_input_table(spark, tmp_path):
    with pytest.raises(FileExistsError, match="the one being cleaned"):
        cleaning.clean(spark, factory.write_data(tmp_path), f"{tmp_path}/.")
