"""Document quality rules, and host-level filtering based on how often a host's documents fail them.

If most of a host's documents fail, its passing documents are dropped too. Raw failure rates would reject small
hosts for a single bad page, so they are shrunk towards the corpus mean using a beta prior fitted to all hosts.
Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantloss.llm.documents import WORD_PATTERN, text_or_empty, split_words
from plantloss.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Short or repetitive documents are dropped; the other rules only affect the host failure rate.

    The prior's strength is capped at ``max_prior_per_host`` documents per host, so that a prior fitted to few hosts
    is not overconfident.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 12.0)
    max_host_failure_rate: float = 0.5
    max_prior_per_host: float = 10.0


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate: ``rate`` is its mean and ``strength`` its pseudo-count in documents."""

    rate: float
    strength: float


def apply_host_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return each input row's quality signals, failed rules, smoothed host failure rate and ``kept`` flag.

    A document is kept unless it is too short or repetitive (``base_failed``) or its host is rejected. Null or
    empty text has no words and fails. Rows without a host skip the host check. Duplicate rows are all counted.
    The result is a report by ``doc_id``: the text and other input columns are omitted to avoid shuffling them.
    """
    # Salt with the partition id to handle skew. Aggregating and joining on host and salt splits a hot host
    # into groups no larger than an input partition.
    salted = check_documents(docs, rules, host_column).withColumn(
        "salt", F.spark_partition_id()
    )
    checked = materialize(salted, "checked_documents")
    salted_counts = materialize(_count_failures(checked, "host", "salt"), "host_parts")
    host_counts = salted_counts.groupBy("host").agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_failed").alias("n_failed")
    )
    host_results = salted_counts.select("host", "salt").join(
        _apply_host_threshold(host_counts, rules), "host"
    )
    is_kept = F.expr("NOT base_failed AND coalesce(host_kept, true) AS kept")
    joined = checked.join(host_results, ["host", "salt"], "left")
    return joined.select(
        "doc_id",
        *_SIGNAL_COLUMNS,
        "base_failed",
        is_kept,
        "broken_rules",
        "host",
        "host_failure_rate",
    )


def evaluate_hosts(
    checked: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``check_documents`` by host into ``n_documents``, ``n_failed``, ``host_failure_rate`` and ``host_kept``."""
    return _apply_host_threshold(
        materialize(_count_failures(checked, "host"), "hosts"), rules
    )


def check_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_column: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, quality signals, failed rule names (``broken_rules``) and ``base_failed``."""
    n_words = F.col("n_words")
    min_length, max_length = rules.mean_word_length
    violations = {
        "short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.max_dup_line_share * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    broken_rules = F.array_compact(
        F.array(
            *[F.when(is_violated, name) for name, is_violated in violations.items()]
        )
    )
    base_failed = violations["short"] | violations["repetitive"]
    return _compute_signals(docs, host_column).withColumns(
        {"broken_rules": broken_rules, "base_failed": base_failed}
    )


def extract_host(url: Column) -> Column:
    """Extract the lower-case host from a URL or bare hostname, without ``www.``, user info or port. Null if absent."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(url.cast("string"))), pattern, 1), F.lit("")
    )


def fit_prior(
    host_counts: DataFrame, rules: QualityRules = QualityRules()
) -> BetaPrior:
    """Fit a beta distribution to the hosts' failure rates by the method of moments (Kleinman, 1973).

    Sampling variance, which is larger for smaller hosts, is subtracted from the observed variance first. Hosts are
    weighted equally, so a very large host cannot dominate the prior.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    n_hosts, mean, variance, mean_inverse_size = host_counts.agg(
        F.count("*"), F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    if n_hosts == 0:
        return BetaPrior(0.0, 1.0)
    max_strength = rules.max_prior_per_host * n_hosts
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return BetaPrior(
        mean,
        (
            min(max_strength, max(1.0, 1 / correlation - 1))
            if correlation > 0
            else max_strength
        ),
    )


def _count_failures(checked: DataFrame, *keys: str) -> DataFrame:
    n_failed = F.count_if(F.size("broken_rules") > 0).alias("n_failed")
    return (
        checked.filter("host IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("n_documents"), n_failed)
    )


def _apply_host_threshold(host_counts: DataFrame, rules: QualityRules) -> DataFrame:
    prior = fit_prior(host_counts, rules)
    smoothed_rate = F.round(
        (F.col("n_failed") + prior.rate * prior.strength)
        / (F.col("n_documents") + prior.strength),
        9,
    )
    return host_counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= rules.max_host_failure_rate,
        }
    )


def _compute_signals(docs: DataFrame, host_column: str) -> DataFrame:
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        extract_host(F.col(host_column)).alias("host"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, ""))
        ).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    windowed = tokenized.withColumn("windows", _sorted_windows(F.col("words")))
    return windowed.select(
        "doc_id",
        "host",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _sorted_windows(words: Column) -> Column:
    """Return the word n-grams with their positions, sorted so that duplicates are adjacent. Null if fewer than two."""
    n_windows = F.size(words) - (_WINDOW_WORDS - 1)
    shifted = [
        F.slice(words, offset + 1, n_windows).alias(f"word{offset}")
        for offset in range(_WINDOW_WORDS)
    ]
    return F.when(
        n_windows > 1,
        F.sort_array(
            F.arrays_zip(*shifted, F.sequence(F.lit(1), n_windows).alias("position"))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        is_equal = F.lit(True)
        # Adjacent sorted windows usually differ in their last word, so compare that first.
        for offset in reversed(range(_WINDOW_WORDS)):
            is_equal &= (
                windows[index][f"word{offset}"] == windows[index - 1][f"word{offset}"]
            )
        return is_equal

    def get_word_positions(index: Column) -> Column:
        return F.array(
            *[
                windows[index - lag]["position"] + offset
                for lag in (0, 1)
                for offset in range(_WINDOW_WORDS)
            ]
        )

    repeats = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), equals_previous)
    return F.when(windows.isNull(), 0).otherwise(
        F.size(F.array_distinct(F.flatten(F.transform(repeats, get_word_positions))))
    )
