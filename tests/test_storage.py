"""Tests for scratch storage, output overwrites and KeyedTable."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from plantloss.concurrency import run_concurrently
from plantloss.schemas import BIGINT, STRING, SchemaError, build_schema
from plantloss.sources import files, keyed_table, outputs, scratch
from plantloss.sources.keyed_table import KeyedTable


def make_keyed_table(spark, table_dir, **options):
    return KeyedTable(
        spark,
        str(table_dir),
        build_schema(name=STRING, amount=BIGINT),
        ["name"],
        **options,
    )


def make_changes_df(spark, amounts):
    """Build change records for a keyed table. An amount of None creates a tombstone for that key."""
    rows = [(name, amount, amount is None) for name, amount in amounts.items()]
    return spark.createDataFrame(rows, "name string, amount bigint, is_void boolean")


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    scratch_path = Path(urlparse(scratch.allocate_scratch_path(spark, "trial")).path)
    assert scratch_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


def test_scope_cleans_up_only_its_own_scratch_data(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    initial_entries = set(files.list_names(spark, scratch.get_shared_folder(spark)))
    with scratch.scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda label: scratch.materialize(spark.range(3), label), ["freed"]
        )
        assert files.exists(spark, scoped_df.inputFiles()[0])
        assert scratch.checkpoint(spark.range(3)).count() == 3
    assert (
        set(files.list_names(spark, scratch.get_shared_folder(spark)))
        == initial_entries
    )
    assert outer_df.count() == 3


def test_unmanaged_directory_is_never_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path), "theirs")
    with pytest.raises(ValueError, match="not a temporary folder"):
        files.remove_temporary_folder(spark, str(tmp_path / "theirs"))
    assert (tmp_path / "theirs").exists()


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "minutes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        outputs.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "minutes.txt").read_text() == "keep"


def test_write_table_does_not_overwrite_unrelated_spark_table(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        outputs.write_table(spark.range(1), str(tmp_path / "theirs"))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 5


def test_write_table_overwrites_interrupted_write(spark, tmp_path):
    outputs.write_table(spark.range(5), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    assert outputs.write_table(spark.range(1), str(tmp_path)).collect() == [(0,)]


def test_keyed_table_supports_upserts_deletes_and_time_travel(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    assert not table.exists() and table.read().collect() == []
    table.commit(make_changes_df(spark, {"a": 1, "b": 2, None: 3}))
    table.commit(make_changes_df(spark, {"a": None, "c": 4, None: 5}))
    table.commit(make_changes_df(spark, {"a": 6, "c": None}))
    assert sorted(table.read().collect(), key=lambda row: row.amount) == [
        ("b", 2),
        (None, 5),
        ("a", 6),
    ]
    assert dict(table.read(before=2).collect()) == {"b": 2, "c": 4, None: 5}
    table.replace(make_changes_df(spark, {"z": 0}))
    assert table.read().collect() == [("z", 0)]


def test_interrupted_commit_preserves_previous_version(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.commit(make_changes_df(spark, {"a": 1}))
    table.commit(make_changes_df(spark, {"a": 2, "b": 2}))
    max(tmp_path.glob("_versions/*/*.json")).unlink()
    assert table.read().collect() == [("a", 1)]
    table.commit(make_changes_df(spark, {"a": 3}))
    assert table.read().collect() == [("a", 3)]


def test_replayed_commit_is_idempotent(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    for version, amounts in [
        (0, {"a": 1}),
        (0, {"a": 1}),
        (1, {"b": 2}),
        (1, {"b": 2}),
    ]:
        table.commit(make_changes_df(spark, amounts), version)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]


def test_compaction_preserves_rows_and_supersedes_old_directories(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, bucket_by="0", max_layers=2)
    for amounts in [{"a": 1, "b": 1}, {"b": None}, {"c": 3}, {"a": 4}]:
        table.commit(make_changes_df(spark, amounts))
    assert dict(table.read_with_voids().drop("is_void").collect()) == {
        "a": 4,
        "b": None,
        "c": 3,
    }
    superseded_dirs = table.superseded_folders()
    referenced_files = table.read().inputFiles() + table.read(before=3).inputFiles()
    assert len(superseded_dirs) == 3
    assert not [
        file
        for file in referenced_files
        for folder in superseded_dirs
        if folder in file
    ]
    table.compact()
    assert len(table.read().inputFiles()) == 1 and dict(table.read().collect()) == {
        "a": 4,
        "c": 3,
    }


def test_small_commits_do_not_read_other_buckets_or_rewrite_base_layer(
    spark, tmp_path, monkeypatch
):
    table = make_keyed_table(spark, tmp_path, max_layers=3)
    table.replace(make_changes_df(spark, {f"name {i}": 0 for i in range(3000)}))
    base_files = set(table.read().inputFiles())
    listed_dirs = []
    original_list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda spark, folder: listed_dirs.append(folder)
        or original_list_names(spark, folder),
    )
    for amount in range(1, 6):
        table.commit(make_changes_df(spark, {"name 7": amount}))
        assert table.next_version() == amount + 1
    pruned_df = table.read(near=make_changes_df(spark, {"name 7": 0}))
    assert (
        dict(pruned_df.collect())["name 7"] == 5
        and len({Path(file).parent.name for file in pruned_df.inputFiles()}) == 1
    )
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= len(base_files) + 2
    )
    assert table.path not in listed_dirs


def test_lookup_returns_latest_rows_for_any_number_of_keys(
    spark, tmp_path, monkeypatch
):
    table = make_keyed_table(spark, tmp_path)
    amounts = {None: 1} | {f"name {i}": i for i in range(3000)}
    table.replace(make_changes_df(spark, amounts))
    table.commit(
        make_changes_df(spark, updates := {None: 2, "name 1": None, "name 2": -2})
    )
    current_amounts = {
        name: amount
        for name, amount in (amounts | updates).items()
        if amount is not None
    }
    monkeypatch.setattr(keyed_table, "_BYTES_PER_CELL", 100)
    for key_count, is_exact in [(0, True), (4, True), (300, True), (2500, False)]:
        lookup_keys = dict.fromkeys(list(amounts)[:key_count], 0)
        actual = dict(table.read(near=make_changes_df(spark, lookup_keys)).collect())
        assert actual == (
            {
                name: current_amounts[name]
                for name in lookup_keys
                if name in current_amounts
            }
            if is_exact
            else current_amounts
        )


def test_read_rejects_mismatched_bucketing(spark, tmp_path):
    make_keyed_table(spark, tmp_path).commit(make_changes_df(spark, {"a": 1}))
    with pytest.raises(SchemaError, match="not laid out by"):
        make_keyed_table(spark, tmp_path, bucket_by="lower(name)").read()


def test_commit_rejects_version_gap(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no version 4"):
        make_keyed_table(spark, tmp_path).commit(
            make_changes_df(spark, {"a": 1}), version=5
        )
