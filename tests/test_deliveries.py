"""Tests for incremental ingestion of CSV deliveries against a reference parser. All malformed lines are synthetic."""

from collections import Counter

import pytest

from plantloss import cli
from plantloss.plans import ingest
from plantloss.plans.deliveries import DeliveryStore
from plantloss.schemas import TABLE_SCHEMAS
from tests import factory
from tests.test_csv import (
    HEADER,
    HEADER_NAMES,
    to_line_rows,
    make_dirty_files,
    make_csv_line,
    load_line_by_line,
    write_files,
)


def ingest_delivery(store, files):
    lines = [
        dict(zip(TABLE_SCHEMAS["production_csv"].names, row))
        for row in to_line_rows(files)
    ]
    file_status_df = store.add_lines(
        factory.table(store.spark, "production_csv", lines)
    )
    return {
        file_name: (status, new_lines)
        for file_name, status, new_lines in file_status_df.collect()
    }


def make_csv_for_machines(*machine_ids):
    return [
        HEADER,
        *(make_csv_line(machine_id=str(machine_id)) for machine_id in machine_ids),
    ]


def collect_machines_by_run_id(runs_df):
    return dict(runs_df.select("production_id", "machine_id").collect())


def test_appended_files_load_each_line_once_and_ledger_reconciles(spark, tmp_path):
    files = make_dirty_files()
    store = DeliveryStore(spark, tmp_path)
    first_delivery = {
        file_name: lines[:4]
        for file_name, lines in files.items()
        if file_name != "extra.csv"
    }
    ingest_delivery(store, first_delivery)
    file_statuses = ingest_delivery(store, files)
    assert (
        file_statuses.items()
        >= {
            "extra.csv": ("new", 2),
            "a.csv": ("grown", 6),
            "twice.csv": ("unchanged", 0),
        }.items()
    )

    accepted, rejected = load_line_by_line(to_line_rows(files))
    sorted_by_delivery = sorted(
        accepted, key=lambda run: run[2] > len(first_delivery.get(run[1], []))
    )
    expected_runs = [
        (production_id, *run[1:])
        for production_id, run in enumerate(sorted_by_delivery)
    ]
    assert sorted(store.read().collect()) == expected_runs
    assert sorted(store.read_rejected().collect()) == rejected

    rejection_counts = Counter(
        (file_name, reason) for file_name, _, reason, *_ in rejected
    )
    expected_ledger = []
    header_errors = {
        "missing.csv": ("date", None),
        "twice.csv": (None, "shift"),
        "blank_header.csv": (",".join(HEADER_NAMES), None),
    }
    for file_name, lines in sorted(files.items()):
        ids = [run[0] for run in expected_runs if run[1] == file_name]
        counts = [
            len(lines),
            len(ids),
            *(
                rejection_counts[file_name, f"bad_{error_type}"]
                for error_type in ("header", "shape", "value")
            ),
        ]
        expected_ledger.append(
            (
                file_name,
                *counts,
                min(ids, default=None),
                max(ids, default=None),
                *header_errors.get(file_name, [None] * 2),
            )
        )
    assert sorted(store.read_ledger().collect()) == expected_ledger


def test_unchanged_and_altered_files_write_nothing(spark, tmp_path):
    store = DeliveryStore(spark, tmp_path)
    ingest_delivery(
        store,
        dict.fromkeys(
            ["same", "edited", "cut", "swapped"], make_csv_for_machines(1, 2)
        ),
    )
    paths_before = sorted(tmp_path.rglob("*"))
    altered_files = {
        "edited": make_csv_for_machines(1, 9, 3),
        "cut": make_csv_for_machines(1),
        "swapped": make_csv_for_machines(2, 1),
    }
    file_statuses = ingest_delivery(
        store, {"same": make_csv_for_machines(1, 2), **altered_files}
    )
    assert file_statuses == {
        "same": ("unchanged", 0),
        **dict.fromkeys(altered_files, ("altered", 0)),
    }
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_interrupted_delivery_has_no_effect_and_late_file_preserves_existing_ids(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store_path = str(tmp_path / "store")
    store = DeliveryStore(spark, store_path)
    ingest_delivery(store, {"m.csv": make_csv_for_machines(1, 2)})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.ledger, "commit", raise_interrupted)
        ingest_delivery(store, {"z.csv": make_csv_for_machines(7, 8, "nine")})
    assert collect_machines_by_run_id(store.read()) == {0: 1, 1: 2}

    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(
        [
            "deliver",
            "--source",
            write_files(tmp_path / "late", {"a.csv": make_csv_for_machines(3)}),
            "--store",
            store_path,
        ]
    )
    assert collect_machines_by_run_id(
        ingest.read_production(spark, store_path, "deliveries")
    ) == {0: 1, 1: 2, 2: 3}
    assert store.read_rejected().isEmpty()


def test_reading_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no delivery"):
        ingest.read_production(spark, str(tmp_path), "deliveries")
