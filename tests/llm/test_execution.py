from plantloss.concurrency import run_concurrently
from plantloss.llm import execution


def test_falls_back_to_sort_merge_join_when_table_exceeds_per_task_limit(
    spark, configure, monkeypatch
):
    def get_executed_plan():
        joined_df = spark.range(10).join(
            execution.hint_shuffle_hash_if_small(stored_df), "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df = execution.store(spark.range(10_000), "rows")
    assert "ShuffledHashJoin" in get_executed_plan()
    monkeypatch.setattr(execution, "_HASHED_BYTES_PER_TASK", 1000)
    assert "SortMergeJoin" in get_executed_plan()


def test_concurrent_steps_enable_shuffle_cleanup_unless_session_overrides_it(spark):
    session = spark.newSession()
    config_key = execution._FREE_SHUFFLES

    def read_config_in_step(_):
        return execution.materialize(
            session,
            "seen",
            lambda: session.sql(f"SELECT {session.conf.get(config_key)}"),
        ).first()[0]

    assert (
        all(run_concurrently(session, read_config_in_step, range(4)))
        and session.conf.get(config_key, None) is None
    )
    session.conf.set(config_key, "false")
    assert not read_config_in_step(0)
