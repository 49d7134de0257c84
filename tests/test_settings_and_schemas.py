import pytest
from pyspark.sql import functions as F

from plantloss import CascadeRule, Rates, Scoring, Settings
from plantloss.schemas import (
    FACT_PRODUCTION,
    MEASURE_COLUMNS,
    RUN_COLUMNS,
    SchemaError,
    conform_to_schema,
)
from tests import factory


def test_run_schema_has_28_columns_including_20_measures():
    assert (len(RUN_COLUMNS), len(MEASURE_COLUMNS)) == (28, 20)


def test_from_mapping_overrides_only_specified_settings():
    rule = {"cause": "downtime_hrs", "effect": "energy_cost", "coefficient": 2}
    settings = Settings.from_mapping(
        {
            "rates": {"downtime_hour": 250},
            "cascade": {"rules": [rule], "unit_costs": {"energy_cost": 1}},
        }
    )
    assert settings.rates == Rates(downtime_hour=250)
    assert settings.cascade.rules == (CascadeRule(**rule),)
    assert [
        settings.cascade.unit_cost(name)
        for name in ("energy_cost", "rework_units", "rework_cost")
    ] == [1, 40, 100]
    assert Settings.from_mapping({}) == Settings()


@pytest.mark.parametrize(
    "make",
    [
        lambda: Rates(material="10 + 1"),
        lambda: Rates(material=float("nan")),
        lambda: Scoring(level_edges=(0, 60, 40, 80, 100)),
        lambda: Scoring(full_frequency_runs=0),
        lambda: CascadeRule("Downtime_Hrs", "rework_units", 1),
        lambda: CascadeRule("downtime_hrs", "machine_id", 1),
        lambda: Settings.from_mapping({"rate": {}}),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()


def test_conform_to_schema_reorders_upcasts_and_drops_extra_columns(spark):
    runs_df = factory.runs(spark, [factory.run(3.0)])
    source_df = runs_df.select(*reversed(runs_df.columns)).withColumns(
        {
            "machine_id": F.col("machine_id").cast("int"),
            "rework_cost": F.lit(3),
            "terminal": F.lit("T1"),
        }
    )
    conformed_df = conform_to_schema(source_df, FACT_PRODUCTION, "runs")
    assert conformed_df.dtypes == runs_df.dtypes
    assert conformed_df.collect() == runs_df.collect()


def test_conform_to_schema_reports_all_mismatches(spark):
    source_df = (
        factory.runs(spark, []).drop("shift").withColumn("planned_quantity", F.lit(1.5))
    )
    with pytest.raises(
        SchemaError,
        match="runs: shift is missing; planned_quantity is double, not bigint",
    ):
        conform_to_schema(source_df, FACT_PRODUCTION, "runs")
