"""Test that stores and streaming tables never mix results computed with different settings."""

import pytest

from plantloss.config import CascadeModel, Rates, Recovery, Scoring, Settings
from plantloss.plans.rescoring import ScoreStore
from plantloss.plans.restatement import MonthlyLedger
from plantloss.sources.pinned_settings import SettingsConflict, pin_settings
from plantloss.sources.tables import stream_table
from plantloss.streaming.production import BreakdownEpisodes
from tests import factory
from tests.factory import make_message, run


def test_pin_settings_accepts_equivalent_values_and_reports_conflicts(spark, tmp_path):
    pin_settings(spark, tmp_path, rates=Rates(), cascade=CascadeModel())
    pin_settings(
        spark,
        tmp_path,
        rates=Rates(downtime_hour=200),
        cascade=Settings.from_mapping({}).cascade,
    )
    with pytest.raises(
        SettingsConflict,
        match=r"rates.labor = 5.0, not 6; cascade.rules = .*, not \[\]",
    ):
        pin_settings(
            spark, tmp_path, rates=Rates(labor=6), cascade=CascadeModel(rules=())
        )


def test_score_store_rejects_changed_weights_but_ignores_unused_settings(
    spark, tmp_path
):
    ScoreStore(spark, tmp_path).load(factory.runs(spark, [run()]))
    messages = factory.make_feed_df(spark, make_message(1, 5))
    with pytest.raises(SettingsConflict, match="scoring.impact_weight"):
        ScoreStore(spark, tmp_path, Settings(scoring=Scoring(impact_weight=0.3))).apply(
            messages
        )
    changes = ScoreStore(
        spark, tmp_path, Settings(recovery=Recovery(urgent=0.9))
    ).apply(messages)
    assert changes.select("production_id", "change_type").collect() == [(5, "added")]


def test_monthly_ledger_rejects_changed_rates(spark, tmp_path):
    MonthlyLedger(spark, tmp_path).load(factory.runs(spark, [run()]))
    with pytest.raises(SettingsConflict, match="rates.downtime_hour"):
        MonthlyLedger(spark, tmp_path, Rates(downtime_hour=260)).apply(
            factory.make_feed_df(spark, make_message(1, 5))
        )


def test_stream_restart_fails_when_pinned_custom_rates_are_omitted(
    spark, empty, tmp_path
):
    stream_df = stream_table(spark, empty, "fact_production")
    BreakdownEpisodes(spark, tmp_path, Settings(Rates(downtime_hour=260))).catch_up(
        stream_df
    )
    with pytest.raises(SettingsConflict, match="rates.downtime_hour = 260, not 200"):
        BreakdownEpisodes(spark, tmp_path).start(stream_df)
