import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantloss.llm import host_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
    make_rows_with_edge_cases,
)

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_quality_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", "é", "#", "<b>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([4, 9, 60, 400])))
        for _ in range(200)
    ]
    rows = make_rows_with_edge_cases(
        [
            *texts,
            generate_text(rng, 49),
            generate_text(rng, 50),
            generate_text(rng, 30_000, letters="ab"),
        ]
    )
    expected = []
    for doc_id, text in rows:
        signals = brute_force.quality_signals(text)
        failed = signals[0] < 50 or 2 * signals[4] > signals[0]
        expected.append((doc_id, *signals, failed, not failed))
    docs_df = with_conflicting_columns(make_df(spark, rows)).withColumn(
        "source", F.lit(None)
    )
    assert assert_same_rows(
        [row[:8] for row in host_rules.apply_host_rules(docs_df).collect()], expected
    )


def test_rejects_all_pages_of_low_quality_host_unless_it_has_few_pages(spark):
    rng = random.Random(1)
    page_counts = {f"site{i}.example": (36, i % 5) for i in range(40)}
    page_counts |= {
        "big.example": (700, 70),
        "https://WWW.spam.example/page": (5, 45),
        "tiny.example": (1, 2),
        None: (1, 9),
    }
    rows = [
        (generate_text(rng, 60) + " $$$" * 9 * (page >= n_good), source)
        for source, (n_good, n_bad) in page_counts.items()
        for page in range(n_good + n_bad)
    ]
    docs_df = make_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    result_rows = host_rules.apply_host_rules(docs_df).collect()
    assert len(result_rows) == len(rows) and not any(
        row.base_failed for row in result_rows
    )
    assert all(row.kept == (row.host != "spam.example") for row in result_rows)
    failure_rates = {row.host: row.host_failure_rate for row in result_rows}
    assert (
        failure_rates["big.example"] == pytest.approx(70 / 770, abs=0.001)
        and failure_rates.pop(None) is None
    )
    hosts_df = host_rules.evaluate_hosts(host_rules.check_documents(docs_df))
    assert dict(
        hosts_df.select("host", "host_failure_rate").collect()
    ) == pytest.approx(failure_rates)


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 60, 4000)
    hosts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = host_rules.fit_prior(
        make_df(spark, hosts, "n_documents long, n_failed long")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "hosts",
    [
        [(5, 0)],
        [(5, 5), (9, 9)],
        [(1, 0), (1, 1)],
        [(50, 0), (50, 50)],
        [(9, 3), (8, 3)],
    ],
)
def test_prior_is_proper_when_moments_are_uninformative(spark, hosts):
    prior = host_rules.fit_prior(
        make_df(spark, hosts, "n_documents long, n_failed long")
    )
    assert 0 <= prior.rate <= 1 <= prior.strength <= 20


def test_extracts_host_from_urls_and_source_names(spark):
    expected_hosts = {
        "http://user@www.A.example:80/x?y": "a.example",
        " src1 ": "src1",
        "//": None,
        "": None,
        None: None,
    }
    result_df = make_df(spark, zip(expected_hosts), "address string").withColumn(
        "host", host_rules.extract_host(F.col("address"))
    )
    assert dict(result_df.collect()) == expected_hosts


def test_empty_input_returns_no_rows(spark):
    assert (
        host_rules.apply_host_rules(
            make_df(spark, [], DOCS_WITH_SOURCE_SCHEMA)
        ).collect()
        == []
    )
