"""Compare streaming tables with their batch SQL under out-of-order input, restarts and micro-batch replay."""

import random

import pyarrow.parquet as pq
import pytest

from plantloss.config import CascadeModel, CascadeRule, Settings
from plantloss.queries import streams
from plantloss.schemas import SchemaError
from plantloss.sources.tables import read_runs, stream_table
from plantloss.streaming.events import CascadeAlerts
from plantloss.streaming.messages import (
    CascadeTotals,
    CurrentRuns,
    MessageLog,
    RejectionAlerts,
)
from plantloss.streaming.production import (
    BreakdownEpisodes,
    DailyLeakage,
    PriorityScores,
    SlidingDowntime,
)
from tests import event_log, factory
from tests.compare import assert_tables_equal, run_sql
from tests.factory import day, make_event, make_message, timestamp_at_minute, run

FEED, FACT = "production_feed", "fact_production"
LIVE_TABLES = {
    MessageLog: (FEED, streams.STREAM_INGEST_FEED_SQL),
    CurrentRuns: (FEED, streams.STREAM_CURRENT_RUNS_SQL),
    CascadeTotals: (FEED, streams.STREAM_CASCADE_TOTALS_SQL),
    RejectionAlerts: (FEED, streams.STREAM_REJECTION_ALERTS_SQL),
    PriorityScores: (FACT, streams.STREAM_PRIORITY_SCORES_SQL),
    DailyLeakage: (FACT, streams.STREAM_DAILY_LEAKAGE_SQL),
    SlidingDowntime: (FACT, streams.STREAM_SLIDING_DOWNTIME_SQL),
    BreakdownEpisodes: (FACT, streams.STREAM_BREAKDOWN_EPISODES_SQL),
    CascadeAlerts: ("loss_events", streams.STREAM_CASCADE_ALERTS_SQL),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per list of rows, then starts a stream that reads one per micro-batch."""

    def write_and_process_batches(table_cls, *batches):
        source, _ = LIVE_TABLES[table_cls]
        input_dir = tmp_path / f"{source}.parquet"
        input_dir.mkdir(exist_ok=True)
        for rows in batches:
            pq.write_table(
                factory.make_arrow_table(source, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        return table_cls(spark, tmp_path / "live").catch_up(
            stream_table(spark, str(tmp_path), source, files_per_batch=1)
        )

    return write_and_process_batches


@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_stream_matches_batch_sql_despite_reordering_and_restarts(
    spark, awkward, tmp_path, deliver, kind
):
    source, sql = LIVE_TABLES[kind]
    rows = factory.make_edge_case_tables()[source]
    random.Random(7).shuffle(rows)
    if kind is RejectionAlerts:
        kind(spark, tmp_path / "live").learn_limits(read_runs(spark, awkward))

    deliver(kind, rows[0::3], rows[1::3])
    # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "live" / "progress" / "commits" / commit_file).unlink()
    result_df = deliver(kind, [], rows[2::3])

    assert not result_df.isEmpty()
    assert_tables_equal(result_df, run_sql(sql, awkward))


@pytest.mark.parametrize("kind", [MessageLog, CascadeTotals])
def test_table_is_empty_before_first_batch(deliver, kind):
    assert deliver(kind).collect() == []


def test_incomplete_messages_are_logged_and_queued_for_review_once(
    spark, tmp_path, deliver
):
    messages = [
        make_message(1, 1),
        make_message(2, 2, machine_id=None),
        make_message(3, 3, is_void=True),
    ]
    log_df = deliver(MessageLog, messages, messages)
    assert dict(log_df.select("message_id", "status").collect()) == {
        1: "ok",
        2: "incomplete",
        3: "void",
    }
    assert [
        row.message_id
        for row in MessageLog(spark, tmp_path / "live").for_review().collect()
    ] == [2]


def test_late_breakdown_merges_two_episodes(deliver):
    first_run, last_run, middle_run = factory.assign_production_ids(
        run(run_date=day(offset), downtime_reason="Breakdown", downtime_hrs=1)
        for offset in (0, 6, 3)
    )
    assert deliver(BreakdownEpisodes, [first_run, last_run]).count() == 2
    assert deliver(BreakdownEpisodes, [middle_run]).collect() == [
        (1, day(0), day(6), 3, 600.0)
    ]


def test_late_cause_event_updates_alert_in_non_utc_time_zone(
    spark, configure, tmp_path, deliver
):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    alert_key = (0, "rejected_units", "rework_units")
    effects = [
        make_event("rework_units", minutes)
        for minutes in (45, 75, 75, 75.001, 200, 210)
    ]
    assert deliver(
        CascadeAlerts,
        [*effects, make_event("rejected_units", 200), make_event("Rejected_units", 44)],
    ).collect() == [(*alert_key, timestamp_at_minute(200), timestamp_at_minute(210), 1)]
    late_causes = [
        make_event("rejected_units", 45),
        make_event("rejected_units", 14.999),
        make_event("rejected_units", 40, production_id=1),
    ]
    assert deliver(CascadeAlerts, late_causes, effects).collect() == [
        (*alert_key, timestamp_at_minute(45), timestamp_at_minute(75), 2)
    ]
    assert not list(tmp_path.glob("live/alerts/commit=000000000002*/bucket=*"))


def test_high_frequency_events_do_not_cause_self_join_explosion(spark, tmp_path):
    measure_expr = "IF(id % 2 = 0, 'energy_cost', 'fuel_consumption') AS measure"
    started_at_expr = f"TIMESTAMP_NTZ '{timestamp_at_minute(0)}' + id * INTERVAL 10 MILLISECONDS AS started_at"
    events_df = spark.range(400_000).selectExpr(
        "id AS event_id", "7L AS production_id", measure_expr, started_at_expr
    )
    events_df.write.parquet(str(tmp_path / "loss_events.parquet"))
    settings = Settings(
        cascade=CascadeModel(
            rules=(CascadeRule("energy_cost", "fuel_consumption", 1.0),) * 2
        )
    )
    alerts = CascadeAlerts(spark, tmp_path / "live", settings)
    (alert,) = alerts.catch_up(
        stream_table(spark, str(tmp_path), "loss_events")
    ).collect()
    assert (alert.cause_at, alert.firings) == (timestamp_at_minute(0), 200_000)


def test_corrections_leave_no_residual_error_in_totals(deliver):
    originals = [
        make_message(1, 1, leakage=0.1),
        make_message(2, 2, leakage=1e17),
        make_message(3, 3, machine_id=2),
    ]
    corrections = [
        make_message(4, 2, revision=2, leakage=0.2),
        make_message(5, 3, revision=2, is_void=True),
    ]
    assert deliver(CascadeTotals, originals, corrections).collect() == [
        (1, 2, 0.3, 0.0, 0.3)
    ]


def test_redelivered_message_does_not_duplicate_alert(spark, tmp_path, deliver):
    RejectionAlerts(spark, tmp_path / "live").learn_limits(
        factory.runs(spark, [run(rejection_rate=0.1)] * 30)
    )
    above_limit = make_message(1, 1, rejection_rate=0.2)
    at_limit = make_message(2, 2, rejection_rate=0.1)
    alerts_df = deliver(
        RejectionAlerts,
        [above_limit, above_limit, at_limit],
        [above_limit, make_message(3, 1, 2, is_void=True)],
    )
    assert [row.message_id for row in alerts_df.collect()] == [1]
    assert spark.read.parquet(str(tmp_path / "live" / "alerts")).count() == 1


@pytest.mark.parametrize(
    "kind", [PriorityScores, BreakdownEpisodes, CascadeTotals, RejectionAlerts]
)
def test_small_batch_reads_and_writes_only_affected_bucket(
    spark, tmp_path, deliver, configure, kind
):
    def make_record(index, revision=1):
        ids = {
            "message_id": (index << 20) + revision,
            "production_id": index << 20,
            "machine_id": index,
        }
        return make_message(
            **ids, revision=revision, downtime_reason="Breakdown", rejection_rate=0.9
        )

    configure("spark.sql.shuffle.partitions", 8)
    if kind is RejectionAlerts:
        kind(spark, tmp_path / "live").learn_limits(
            factory.runs(spark, [run(rejection_rate=0.1)] * 30)
        )
    deliver(kind, map(make_record, range(400)))
    with event_log.recorded(spark, tmp_path) as events:
        result_df = deliver(kind, [make_record(7, revision=2)])
    assert result_df.count() == 400 + (kind is RejectionAlerts)
    scan_locations = {
        node["metadata"].get("Location", "")
        for _, node in event_log.iter_plan_nodes(events)
    }
    first_commit_scans = [
        location for location in scan_locations if "commit=000000000000" in location
    ]
    assert first_commit_scans and all(
        "(1 paths)" in location and "bucket=" in location
        for location in first_commit_scans
    )
    new_commit_dirs = list(tmp_path.glob("live/**/commit=000000000001*"))
    assert new_commit_dirs and all(
        len(list(commit_dir.glob("bucket=*"))) == 1 for commit_dir in new_commit_dirs
    )


def test_state_store_defaults_to_rocksdb(spark, tmp_path, deliver):
    deliver(CurrentRuns, [make_message(1, 1)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "live" / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    pq.write_table(
        factory.make_arrow_table(FACT, []).drop_columns("shift"),
        tmp_path / f"{FACT}.parquet",
    )
    with pytest.raises(SchemaError, match="shift is missing"):
        stream_table(spark, str(tmp_path), FACT)


def test_rejection_alerts_require_learned_limits(deliver):
    with pytest.raises(RuntimeError, match="learn_limits"):
        deliver(RejectionAlerts)
