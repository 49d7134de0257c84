"""End-to-end job tests covering CLI usage, reruns, and missing or invalid inputs."""

import json

import pytest
from pyspark.sql import functions as F

from plantloss import cli, queries
from plantloss.plans import (
    batch_analysis,
    dashboard,
    exports,
    ingest,
    report_pack,
    star_schema,
)
from plantloss.queries import jobs, loading
from plantloss.schemas import SchemaError
from plantloss.sources import csv_files
from plantloss.sources.outputs import write_table
from plantloss.sources.tables import read_runs, read_table
from tests import event_log, factory
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Return a function that runs the CLI on the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def assert_output_matches_sql(spark, output_dir, data_dir):
    sql = queries.sql_definition(queries.catalog()[output_dir.name])
    assert_tables_equal(spark.read.parquet(str(output_dir)), run_sql(sql, data_dir))


def test_csv_analysis_overwrites_previous_output(spark, typical, awkward, tmp_path):
    source = str(tmp_path / "runs")
    output = tmp_path / "analysis"
    batch_analysis.run(spark, f"{awkward}/fact_production.parquet", str(output))
    exports.export_production(read_runs(spark, typical), source)
    summary_df = batch_analysis.run(spark, source, str(output), "csv")
    assert_tables_equal(summary_df, run_sql(jobs.BATCH_ANALYSIS_SQL, typical))
    assert_tables_equal(
        csv_files.read_cascade(spark, str(output / "cascade")),
        run_sql(loading.CASCADE_EXPORT_SQL, typical),
    )
    assert (
        spark.read.parquet(str(output / "downtime_vs_leakage")).count()
        == read_runs(spark, typical).count()
    )
    assert {"direct_loss", "cascade_rank"} <= set(
        spark.read.parquet(str(output / "top_machines")).columns
    )


def test_failed_stage_fails_analysis_and_writes_no_summary(spark, typical, tmp_path):
    (tmp_path / "cascade").write_text("in the way")
    with pytest.raises(FileExistsError):
        batch_analysis.run(spark, f"{typical}/fact_production.parquet", str(tmp_path))
    assert not (tmp_path / "summary").exists()


def test_failed_rerun_marks_previous_summary_stale(spark, typical, tmp_path):
    write_table(spark.range(5), str(tmp_path / "summary"))
    (tmp_path / "cascade").write_text("in the way")
    with pytest.raises(FileExistsError):
        batch_analysis.run(spark, f"{typical}/fact_production.parquet", str(tmp_path))
    assert (
        "has not finished"
        in spark.read.parquet(str(tmp_path / "summary")).first().stale
    )


def test_dashboard_skips_only_cascade_page_when_cascade_table_is_incomplete(
    spark, awkward, tmp_path, caplog
):
    assert csv_files.read_cascade(spark, str(tmp_path / "stopped")) is None
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    write_table(spark.range(5), str(tmp_path / "top_cascade_machines"))
    control_totals = dashboard.refresh(
        read_runs(spark, awkward), str(tmp_path / "stopped"), str(tmp_path)
    ).collect()
    assert "skipping the cascade page" in caplog.text
    assert (
        "no finished cascade table"
        in spark.read.parquet(str(tmp_path / "top_cascade_machines")).first().stale
    )
    assert len(control_totals) == 14 and "cascade" not in {
        row.page for row in control_totals
    }
    for row in control_totals:
        assert_output_matches_sql(spark, tmp_path / row.table_name, awkward)


def test_dashboard_from_csv_matches_ingest_then_refresh_and_overwrites_partial_output(
    spark, typical, tmp_path, command, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    lines_df = read_table(spark, typical, "production_csv")
    raw_dir = tmp_path / "raw"
    output = tmp_path / "dashboard"
    raw_dir.mkdir()
    for file_name, rows in (
        lines_df.toPandas().sort_values("line_no").groupby("file_name")
    ):
        (raw_dir / file_name).write_text(
            "".join(f"{line}\n" for line in rows.line_text), encoding="utf-8"
        )
    rejected_df = ingest.load_lines(lines_df, str(tmp_path)).rejected

    write_table(spark.range(5), str(output / "control_sheet"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard, "_write_sheet", raise_interrupted)
        dashboard.refresh_from_lines(lines_df.where("line_no < 5"), str(output))
    assert (
        "has not finished"
        in spark.read.parquet(str(output / "control_sheet")).first().stale
    )
    (output / "top_problems" / "_temporary" / "0").mkdir(parents=True)
    command("dashboard-from-csv", "--source", raw_dir, "--output", output)

    control_totals_df = spark.read.parquet(str(output / "control_sheet"))
    assert_tables_equal(
        control_totals_df.where("page != 'load'"),
        run_sql(jobs.DASHBOARD_REFRESH_SQL, tmp_path),
    )
    assert_tables_equal(
        spark.read.parquet(str(output / "ingest_rejected_lines")), rejected_df
    )
    expected_cascade = run_sql(loading.CASCADE_EXPORT_SQL, tmp_path)
    assert_tables_equal(
        csv_files.read_cascade(spark, str(output / "cascade_export")), expected_cascade
    )
    assert sorted(control_totals_df.where("page = 'load'").drop("page").collect()) == [
        (
            "cascade_export",
            len(expected_cascade),
            pytest.approx(expected_cascade.to_pandas().total_cascade_loss.sum()),
        ),
        (
            "ingest_rejected_lines",
            *rejected_df.agg(F.count("*"), F.sum("line_no")).first(),
        ),
    ]


def test_cleaned_output_is_usable_as_data_directory(tmp_path, command):
    valid_run = factory.run(7.0, total_production_cost=7)
    rows = factory.assign_production_ids(
        [valid_run, valid_run | {"shift": " morning"}, factory.run(-1.0)]
    )
    data_dir = factory.write_data(tmp_path, fact_production=rows)
    summary = command("clean", "--data", data_dir, "--output", tmp_path / "ok")
    assert all(
        status in summary for status in ("kept", "double_booked", "inconsistent")
    )
    assert " 7.0" in command("query", "top_machines", "--data", tmp_path / "ok")


def test_management_report_renders_text_and_overwrites_previous_output(
    tmp_path, command
):
    for leakage in (1.0, 1234566.5):
        rows = [
            factory.run(leakage, machine_id=7, product_id=12),
            factory.run(-2000.5, machine_id=10, shift=None),
        ]
        data_dir = factory.write_data(
            tmp_path, fact_production=factory.assign_production_ids(rows)
        )
        command("management-report", "--data", data_dir, "--output", tmp_path / "out")
    text = "".join(
        part_file.read_text(encoding="utf-8")
        for part_file in sorted((tmp_path / "out" / "report").glob("part-*"))
    )
    assert text.startswith(
        "\nHeadlines\n  total_cost:  ₹0\n  total_leakage:  ₹1,232,566\n  leakage_pct:  0.0%\n"
    )
    assert (
        "  1:  Machine 7 - Product 12  ₹1,234,566  High priority: Optimize setup procedure\n"
        in text
    )
    assert "  Quality:  1,232,566.00\n" in text and text.count("Headlines") == 1
    assert text.endswith(
        "Total cascade loss by machine\n  7:  ₹1,234,566\n  10:  ₹-2,000\n"
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [("batch_analysis", 4), ("dashboard_refresh", 4), ("sql_report_pack", 1)],
)
def test_jobs_stay_within_fact_table_scan_limit(spark, typical, tmp_path, name, most):
    with event_log.recorded(spark, tmp_path) as events:
        queries.catalog()[name](spark, typical)
    assert 1 <= event_log.count_scans(events, "fact_production") <= most


def test_reports_overwrite_previous_output_and_leave_tables_registered(
    spark, typical, awkward, tmp_path, command
):
    report_pack.run(spark, typical, str(tmp_path))
    assert "leakage_moving_average" in command(
        "reports", "--data", awkward, "--output", tmp_path
    )
    for name in report_pack.CONTROL_COLUMNS:
        assert_output_matches_sql(spark, tmp_path / name, awkward)
    assert (
        spark.sql("SELECT * FROM fact_production").count()
        == read_runs(spark, awkward).count()
    )


def test_star_schema_can_be_reloaded_and_queried_by_name(
    spark, typical, awkward, tmp_path, command
):
    for data_dir in (typical, awkward):
        command(
            "star",
            "--data",
            data_dir,
            "--output",
            tmp_path / "o'clock load",
            "--database",
            "plant",
        )
    assert_tables_equal(
        spark.sql("SELECT * FROM plant.fact_production"), read_runs(spark, awkward)
    )


def test_duplicate_dimension_key_fails_load_before_writing(spark, tmp_path):
    data_dir = factory.write_data(
        tmp_path, dim_supplier=[{"supplier_id": 4}, {"supplier_id": 4}]
    )
    with pytest.raises(SchemaError, match="dim_supplier: supplier_id .* 2 rows have 4"):
        star_schema.load(spark, data_dir, str(tmp_path / "star"), "refused")
    assert not (tmp_path / "star").exists()


@pytest.mark.parametrize("kind", ["managed", "external"])
def test_load_refuses_to_overwrite_unrelated_table_with_same_name(
    spark, typical, tmp_path, kind
):
    spark.sql(f"CREATE DATABASE {kind}")
    write_options = {"path": str(tmp_path / "theirs")} if kind == "external" else {}
    spark.range(5).write.saveAsTable(f"{kind}.dim_product", **write_options)
    with pytest.raises(FileExistsError, match=f"{kind}.dim_product"):
        star_schema.load(spark, typical, str(tmp_path), kind)
    assert spark.table(f"{kind}.dim_product").count() == 5


def test_export_refuses_to_overwrite_input_table(spark, typical, tmp_path, command):
    input_df = write_table(
        read_runs(spark, typical), str(tmp_path / "fact_production.parquet")
    )
    with pytest.raises(SystemExit):
        command(
            "export",
            "enriched",
            "--data",
            tmp_path,
            "--output",
            f"{tmp_path}/./fact_production.parquet/",
        )
    assert_tables_equal(input_df, read_runs(spark, typical))


def test_filtering_enriched_table_by_priority_level_preserves_scores(
    spark, awkward, tmp_path
):
    enriched_df = exports.export_enriched(read_runs(spark, awkward), str(tmp_path))
    high_priority_df = exports.read_enriched(spark, str(tmp_path), ["High", "Critical"])
    assert_tables_equal(
        high_priority_df, enriched_df.where(F.round("priority_score", 9) > 60)
    )


def test_raw_csv_to_machine_breakdown_with_custom_rates(tmp_path, command):
    runs_table = factory.make_arrow_table(
        "fact_production",
        factory.assign_production_ids([factory.run(downtime_hrs=2, machine_id=7)] * 3),
    )
    raw_pdf = (
        runs_table.to_pandas()
        .drop(columns="production_id")
        .rename(columns={"run_date": "date"})
    )
    raw_pdf.to_csv(tmp_path / "raw.csv", index=False)
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"rates": {"downtime_hour": 111}}))

    command("ingest", "--source", tmp_path / "raw.csv", "--output", tmp_path / "data")
    command(
        "export",
        "cascade",
        "--data",
        tmp_path / "data",
        "--output",
        tmp_path / "cascade",
        "--settings",
        settings_path,
    )
    assert "666.0" in command("machine", 7, "--cascade", tmp_path / "cascade")
    assert "1200.0" in command(
        "query",
        "top_machines",
        "--data",
        tmp_path / "data",
        "--output",
        tmp_path / "top",
    )
    assert "1200.0" in command(
        "analyse",
        "--source",
        tmp_path / "raw.csv",
        "--format",
        "raw-csv",
        "--output",
        tmp_path,
    )


def test_merge_and_stream_commands_resume_from_stored_state(awkward, tmp_path, command):
    merge_args = ("merge", "runs", "--data", awkward, "--store", tmp_path / "runs")
    assert "Morning" in command(*merge_args)
    assert "Morning" not in command(*merge_args)
    stream_args = (
        "stream",
        "rejection-alerts",
        "--data",
        awkward,
        "--store",
        tmp_path / "alerts",
    )
    assert command(*stream_args) == command(*stream_args)


def test_list_command_prints_every_query_with_description(command):
    lines = command("list").splitlines()
    assert [line.split(":")[0] for line in lines] == list(queries.catalog())
    assert all(line.endswith(".") for line in lines)


def test_schema_mismatch_is_reported_without_stack_trace(
    spark, tmp_path, command, capsys
):
    spark.range(1).write.parquet(str(tmp_path / "fact_production.parquet"))
    with pytest.raises(SystemExit, match="1"):
        command("query", "top_machines", "--data", tmp_path)
    assert "fact_production: production_id is missing" in capsys.readouterr().err
