"""Test queries against their reference SQL on typical, edge-case and empty datasets."""

import pytest

from plantloss import queries
from tests.compare import assert_tables_equal, run_sql

CATALOG = queries.catalog()
WITH_SQL = [name for name, query in CATALOG.items() if queries.sql_definition(query)]
ALWAYS_NON_EMPTY_QUERIES = ["cascade_rule_evidence", "dashboard_from_csv"]


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, side_by_side):
    return side_by_side(
        test_query_matches_its_sql,
        lambda name: CATALOG[name](spark, data_dir).toArrow(),
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_its_sql(data_dir, results, name):
    assert_tables_equal(
        results[name].result(), run_sql(queries.sql_definition(CATALOG[name]), data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [name for name in CATALOG if name not in [*WITH_SQL, *ALWAYS_NON_EMPTY_QUERIES]],
)
def test_query_without_sql_handles_empty_input(spark, empty, name):
    expected = [("all", 0, 0, 0)] if name == "approx_distinct_problems" else []
    assert CATALOG[name](spark, empty).collect() == expected


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("monthly_category_variance", "month", False),
        ("monthly_overtime", "month", False),
        ("monthly_trends", "month", False),
        ("cascade_by_machine", "cascade_rank", False),
        ("supplier_material_variance", "leakage", True),
        ("shift_performance", "efficiency", True),
        ("product_rejection_rework", "rework_cost", True),
        ("department_energy_variance", "energy_variance", True),
        ("department_gross_leakage", "total_leakage", True),
        ("priority_summary", "run_count", True),
    ],
)
def test_report_is_sorted(spark, awkward, name, column, descending):
    values = [row[column] for row in CATALOG[name](spark, awkward).collect()]
    non_null_values = [value for value in values if value is not None]
    assert values[: len(non_null_values)] == sorted(non_null_values, reverse=descending)
