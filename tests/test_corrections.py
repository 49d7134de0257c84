"""Tests for merging the correction feed into stores: incremental batches, replays and failure recovery."""

import pytest
from pyspark.sql import functions as F

from plantloss.plans.corrections import ProductionStore
from plantloss.plans.rescoring import ScoreStore
from plantloss.plans.restatement import MonthlyLedger
from plantloss.queries.corrections import MERGE_RUN_CORRECTIONS_SQL
from plantloss.queries.inputs import priced_sql, scored_sql
from plantloss.sources.tables import read_runs, read_table
from tests import event_log, factory
from tests.compare import assert_tables_equal, run_sql
from tests.factory import day, make_message, run

FULL_RECOMPUTE_SQL = {
    ProductionStore: "SELECT * FROM merged",
    ScoreStore: f"SELECT production_id, priority_score, priority_level FROM {scored_sql('merged')}",
    MonthlyLedger: f"SELECT production_id, month, total_leakage FROM {priced_sql('merged')}",
}


@pytest.mark.parametrize("kind", FULL_RECOMPUTE_SQL)
def test_out_of_order_and_replayed_batches_match_full_recompute(
    spark, awkward, tmp_path, kind
):
    feed_df = read_table(spark, awkward, "production_feed")
    kind(spark, tmp_path).load(read_runs(spark, awkward))
    for batch_id in (1, 0, 1):
        kind(spark, tmp_path).apply(feed_df.filter(F.col("message_id") % 2 == batch_id))
    expected = run_sql(
        f"WITH merged AS ({MERGE_RUN_CORRECTIONS_SQL}) {FULL_RECOMPUTE_SQL[kind]}",
        awkward,
    )
    assert_tables_equal(kind(spark, tmp_path).read(), expected)


def test_only_higher_revision_restores_voided_run(spark, tmp_path):
    store = ProductionStore(spark, tmp_path)
    store.load(factory.runs(spark, [run()]))
    store.apply(
        factory.make_feed_df(spark, make_message(5, 0, revision=2, is_void=True))
    )
    assert store.apply(
        factory.make_feed_df(
            spark, make_message(9, 0, revision=1), make_message(4, 0, revision=2)
        )
    ).isEmpty()
    assert store.read().isEmpty()
    store.apply(factory.make_feed_df(spark, make_message(1, 0, revision=3, shift=None)))
    assert store.read().select("revision", "shift").collect() == [(3, None)]


def test_priority_level_changes_when_another_run_leaves_the_group(spark, tmp_path):
    store = ScoreStore(spark, tmp_path)
    store.load(factory.runs(spark, [run(2450.0), run(0.0), run(100.0, machine_id=2)]))
    machine_change_df = factory.make_feed_df(spark, make_message(1, 1, machine_id=3))
    assert store.apply(machine_change_df).collect() == [
        (0, "relevelled", "Medium", "Low", pytest.approx(40))
    ]
    latest_commit_df = spark.read.parquet(str(max(tmp_path.glob("by_pair/commit=*"))))
    rows = latest_commit_df.select("production_id", "machine_id", "is_void").collect()
    assert sorted(rows) == [(0, 1, False), (1, 1, True), (1, 3, False)]
    assert store.apply(machine_change_df).isEmpty()


def test_small_batch_scans_fraction_of_large_bucket(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", 1)
    num_runs = 400_000
    store = ScoreStore(spark, tmp_path / "store")
    runs_df = factory.runs(spark, [run(100.0)]).withColumn(
        "production_id", F.expr(f"explode(sequence(1L, {num_runs}))")
    )
    store.load(
        runs_df.withColumn("machine_id", F.col("production_id") % (num_runs // 10))
    )
    with event_log.recorded(spark, tmp_path) as events:
        store.apply(
            factory.make_feed_df(
                spark,
                *(make_message(n, n * 130_001, machine_id=n + 100) for n in (1, 2, 3)),
            )
        )
    assert (
        60
        <= event_log.count_scanned_rows(events, "by_pair/commit=000000000000")
        < num_runs / 25
    )
    assert (
        3
        <= event_log.count_scanned_rows(events, "by_run/commit=000000000000")
        < num_runs / 8
    )
    rescored_df = spark.read.parquet(str(max(tmp_path.glob("store/by_pair/commit=*"))))
    assert rescored_df.filter("NOT is_void").count() == 3 * (9 + 11)


def test_rescoring_interrupted_between_table_commits_has_no_effect(spark, tmp_path):
    store = ScoreStore(spark, tmp_path)
    store.load(factory.runs(spark, [run()]))
    store.apply(
        factory.make_feed_df(
            spark, make_message(1, 0, is_void=True), make_message(2, 5)
        )
    )
    max(tmp_path.glob("by_run/_versions/*/*.json")).unlink()
    assert [row.production_id for row in store.read().collect()] == [0]
    store.apply(factory.make_feed_df(spark, make_message(3, 6)))
    assert sorted(row.production_id for row in store.read().collect()) == [0, 6]


def test_restatement_rewrites_only_affected_months_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    ledger = MonthlyLedger(spark, tmp_path)
    ledger.load(
        factory.runs(
            spark,
            [
                run(1.0, run_date=day(0)),
                run(2.0, run_date=day(40)),
                run(4.0, run_date=None),
            ],
        )
    )
    initial_folders = ledger.folders()
    feed_df = factory.make_feed_df(
        spark, make_message(1, 1, leakage=8.0, run_date=day(70))
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ledger.index, "commit", raise_interrupted)
        ledger.apply(feed_df)
    assert ledger.folders() == initial_folders

    assert set(ledger.apply(feed_df).collect()) == {
        (None, 1, 1, 4.0, 4.0, False),
        ("2025-01", 1, 1, 1.0, 1.0, False),
        ("2025-02", 1, 0, 2.0, 0.0, True),
        ("2025-03", 0, 1, 0.0, 8.0, True),
    }
    assert ledger.folders()["2025-01"] == initial_folders["2025-01"]
    assert "2025-02" not in ledger.folders()
    assert ledger.apply(feed_df).filter("restated").isEmpty()
