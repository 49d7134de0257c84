"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c ",
    "x",
    "one two",
    "ONE  two\n",
    "12345 !!! ...",
    "a a a a a a a a a a a a a a a a a a a a",
    "no break spaces\u0085are not white   here　 either",
    "nul\x00and\x01control \x1f bytes\x1c split nothing",
    "日本語の文章には空白がありません。" * 4,
    "emoji 😀😀 and astral 𐍈 letters, İstanbul ÉCOLE straße",
    "it's they've, we'll... <|endoftext|>  <s> </s> trailing   ",
    "w" * 5000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "version finding _finding found_id block size digest group anchor words lines line place key count salt host "
    "path prefix leaf start length piece offset duplicate score lang_pred n_words n_removed n_lines component_id _at"
).split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(
    rng: random.Random, num_words: int, letters: str = "aeioustnrlmk"
) -> str:
    """Generate random words of one to seven letters. Short words repeat often."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly substitute, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def assign_doc_ids(texts: Iterable[str | None], seed: int = 0) -> Rows:
    """Assign each text a unique random id, including negative ids and ids that exceed 32 bits."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-20, 4 * len(texts)), len(texts))
    return [
        (doc_id << 40 if doc_id % 7 == 0 else doc_id, text)
        for doc_id, text in zip(ids, texts)
    ]


def make_rows_with_edge_cases(texts: Iterable[str], seed: int = 0) -> Rows:
    """Build rows from the texts, adding each edge-case text twice, a duplicate row, an id with two texts and null ids."""
    rows = assign_doc_ids([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], seed)
    return [
        *rows,
        rows[0],
        (rows[1][0], "another text under the same id"),
        (None, rows[2][1]),
        (None, None),
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> bool:
    """Assert that both inputs have the same rows, including duplicates, ignoring order."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
    return True
