"""Test query scalability: physical plan shape, data skew handling and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from plantloss import queries
from plantloss.distributed.ordering import with_average_ranks
from plantloss.distributed.skew import join_lookup
from plantloss.models import rejection
from plantloss.operators import anomalies, audit, cascade, diagnostics, trend
from plantloss.queries.inputs import read_priced
from plantloss.sources.scratch import materialize
from tests import event_log, factory
from tests.compare import assert_tables_equal

CATALOG = queries.catalog()
BATCH_QUERIES = [
    name for name, query in CATALOG.items() if not query.__module__.endswith("streams")
]
MACHINES = [{"machine_id": 1}]
SIZE_CHECKED_BROADCAST_QUERIES = ["leakage_root_cause_effects"]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates planning for large data, where no table is under the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture(scope="module")
def plans(cluster, typical, side_by_side, tmp_path_factory):
    """Return each query's final physical plan and the plan nodes executed eagerly while building the query."""

    def build_plan(name):
        cluster.sparkContext.setJobDescription(name)
        return get_physical_plan(CATALOG[name](cluster, typical))

    with event_log.recorded(cluster, tmp_path_factory.mktemp("events")) as events:
        final_plans = side_by_side(test_plan_has_no_bottleneck, build_plan)
    return final_plans, {
        (name, node["nodeName"]) for name, node in event_log.iter_plan_nodes(events)
    }


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_bottleneck(plans, name):
    final_plans, eager_nodes = plans
    plan = final_plans[name].result()
    eager_node_names = " ".join(node for query, node in eager_nodes if query == name)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", eager_node_names
    )
    assert ("Broadcast" in eager_node_names) == (name in SIZE_CHECKED_BROADCAST_QUERIES)
    single_partition_window = re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    )
    assert not single_partition_window or name == "leakage_moving_average"


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("run_leakage", 0),
        ("cascade_direct_only", 0),
        ("top_machines", 1),
        ("priority_scores", 1),
        ("pair_trend_scores", 1),
        ("run_anomaly_scores", 1),
    ],
)
def test_shuffle_count(cluster, typical, name, expected):
    plan = get_physical_plan(CATALOG[name](cluster, typical))
    assert count_shuffles(plan) == expected and "Join" not in plan


def test_column_pruning_and_predicate_pushdown(cluster, typical):
    plan = get_physical_plan(CATALOG["downtime_by_reason"](cluster, typical))
    assert "PushedFilters: [IsNotNull(downtime_reason)]" in plan
    assert "ReadSchema: struct<downtime_hrs:double,downtime_reason:string>" in plan
    assert "fuel_consumption" not in get_physical_plan(
        CATALOG["priority_scores"](cluster, typical)
    )


def test_enriched_export_sends_only_history_input_columns_to_python(
    cluster, typical, tmp_path
):
    with event_log.recorded(cluster, tmp_path) as events:
        CATALOG["enriched_fact_export"](cluster, typical)
    arrow_nodes = [
        node["simpleString"]
        for _, node in event_log.iter_plan_nodes(events)
        if "Arrow" in node["nodeName"]
    ]
    assert {
        name
        for arrow_node in arrow_nodes
        for name in re.findall(r"(\w+)#", arrow_node.split(")")[0])
    } == set(trend.HISTORY_INPUTS)


@pytest.mark.parametrize(
    "name", ["product_leaderboards", "top_sources_by_slice", "downtime_scatter_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(cluster, typical, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(CATALOG[name](cluster, typical)),
    )


def test_skew_join_applies_even_when_followed_by_group_by_on_join_key(cluster):
    skewed_df = cluster.range(0, 50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 50 = 0, id % 1000, 0) AS key"
    )
    lookup_df = materialize(
        cluster.range(1000).selectExpr("id AS key", "id AS weight"), "weights"
    )
    totals_df = (
        join_lookup(skewed_df, lookup_df, ["key"]).groupBy("key").sum("id", "weight")
    )
    assert len(totals_df.collect()) == 20
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.fixture(scope="module")
def lopsided(cluster):
    """Return heavily skewed priced runs, nearly all of which are duplicates of a single run."""
    duplicates_df = factory.make_priced_runs_df(
        cluster, [factory.run(rejected_units=1)]
    )
    duplicates_df = duplicates_df.withColumn(
        "production_id", F.expr("explode(sequence(1L, 30000))")
    ).repartition(6)
    skewed_machine_id = F.expr("IF(production_id % 50 = 0, production_id % 1000, 1)")
    return materialize(
        duplicates_df.withColumn("machine_id", skewed_machine_id), "lopsided"
    )


@pytest.mark.parametrize(
    "joined",
    [
        lambda priced: cascade.drilldown(cascade.run_impacts(priced)),
        lambda priced: audit.duplicate_run_leakage(priced),
        lambda priced: trend.look_up_pair_history(priced, 90),
        lambda priced: audit.inconsistent_runs(
            priced, factory.table(priced.sparkSession, "dim_machine", MACHINES)
        ),
        lambda priced: rejection.predict(rejection.fit(priced), priced),
        lambda priced: with_average_ranks(
            priced.select("production_id", "machine_id"), place="machine_id"
        ),
    ],
)
def test_operators_use_skew_join_for_hot_keys(lopsided, joined):
    result = joined(lopsided)
    assert len(result.toArrow()) > 29_000
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize(
    "analysis",
    [
        lambda priced: trend.with_pair_history(priced, 90, max_pair_rows=150),
        lambda priced: anomalies.downtime_outliers(priced),
        lambda priced: diagnostics.leakage_pareto(priced),
    ],
)
def test_task_retries_do_not_change_results(spark, awkward, analysis):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    priced = read_priced(spark, awkward)
    flaky_df = priced.repartition(2).mapInArrow(
        fail_first_attempt_after_last_batch, priced.schema
    )
    assert_tables_equal(analysis(flaky_df), analysis(priced))
