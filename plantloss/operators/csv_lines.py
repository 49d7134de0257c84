"""Parse raw production CSV lines (``file_name``, ``line_no``, ``line_text``) into typed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantloss.distributed.ordering import compute_running_totals
from plantloss.functions.aggregates import row_count
from plantloss.functions.csv_text import (
    can_cast_directly,
    cast_field,
    validate_fields,
    split_fields,
)
from plantloss.schemas import CSV_HEADERS, RUN_COLUMNS, RUN_COLUMN_TYPES
from plantloss.sources.scratch import materialize

# Files are partitioned into blocks of this many lines, so that a large file is spread across tasks.
LINES_PER_BLOCK = 20_000
_BLOCK_KEYS = ["file_name", "block"]

QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "bad_column", "line_text"]
REJECTION_REASONS = ["bad_header", "bad_shape", "bad_value"]

_EXPECTED_HEADERS_SQL = f"array({', '.join(map(repr, CSV_HEADERS.values()))})"


def file_layouts(lines: DataFrame) -> DataFrame:
    """Return the ``width`` and run column ``positions`` of each file whose header has every run column exactly once.

    ``is_usual`` is true if the file has only those columns, in the order of the production table.
    """
    return (
        _parse_headers(lines)
        .selectExpr(
            "file_name",
            "size(names) AS width",
            f"transform({_EXPECTED_HEADERS_SQL}, name -> int(array_position(names, name)) - 1) AS positions",
            f"size(filter(names, name -> array_contains({_EXPECTED_HEADERS_SQL}, name))) AS mentions",
        )
        .filter(f"array_min(positions) >= 0 AND mentions = {len(CSV_HEADERS)}")
        .withColumn("is_usual", F.expr("positions = sequence(0, width - 1)"))
        .drop("mentions")
    )


def find_header_errors(lines: DataFrame) -> DataFrame:
    """Return the comma-separated ``missing_columns`` and ``repeated_columns`` of each non-empty file, or null if none.

    A header with malformed quoting is treated as missing every column.
    """

    def columns_with_count_sql(comparison: str) -> str:
        count_sql = "size(filter(coalesce(names, array()), name -> name = wanted))"
        return f"nullif(array_join(filter({_EXPECTED_HEADERS_SQL}, wanted -> {count_sql} {comparison}), ','), '')"

    error_exprs = [
        f"{columns_with_count_sql('= 0')} AS missing_columns",
        f"{columns_with_count_sql('> 1')} AS repeated_columns",
    ]
    return _parse_headers(lines).selectExpr("file_name", *error_exprs)


def parse(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Parse each non-empty data line into typed run columns, or set the ``reason`` it is rejected.

    The reason is the first that applies of ``bad_header``, ``bad_shape`` (malformed quoting or wrong field count)
    and ``bad_value``. ``bad_column`` is the first column that fails to parse. Only rejected lines keep their text.

    A single repartition by block balances the parsing work, co-locates each block with its file's
    layout, and serves the window that counts the block's accepted lines in ``place_in_block``.

    Nearly all lines use only common date and number formats. They take a fast path: one regex match,
    then a direct cast. Only the remaining lines are validated field by field.
    """
    data_lines = lines.filter("line_no > 1").withColumn(
        "block", F.expr(f"line_no DIV {lines_per_block}")
    )
    layouts = materialize(
        data_lines.select(*_BLOCK_KEYS)
        .distinct()
        .join(file_layouts(lines), "file_name"),
        "block_layouts",
    )
    data_types = list(RUN_COLUMN_TYPES.values())
    ordered_fields_sql = f"""
        CASE
            WHEN NOT size(fields) <=> width THEN NULL
            WHEN is_usual THEN fields
            ELSE transform(positions, position -> fields[position])
        END"""
    validated_fields = F.when(F.col("is_plain"), F.col("in_order")).otherwise(
        validate_fields("in_order", data_types)
    )
    typed_cols = {
        name: F.expr(cast_field(f"sound[{index}]", data_type))
        for index, (name, data_type) in enumerate(RUN_COLUMN_TYPES.items())
    }
    first_invalid_index_sql = (
        "int(array_position(transform(sound, field -> field IS NULL), true)) - 1"
    )
    bad_column_sql = f"IF(is_plain OR malformed IS NOT NULL, NULL, get(array{tuple(RUN_COLUMNS)}, {first_invalid_index_sql}))"
    malformed_sql = "CASE WHEN width IS NULL THEN 'bad_header' WHEN NOT size(fields) <=> width THEN 'bad_shape' END"
    cumulative_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        data_lines.filter("line_text != ''")
        .repartition(*_BLOCK_KEYS)
        .join(layouts, _BLOCK_KEYS, "left")
        .withColumn("fields", split_fields("line_text"))
        .selectExpr(
            *_BLOCK_KEYS,
            "line_no",
            "line_text",
            f"{malformed_sql} AS malformed",
            f"{ordered_fields_sql} AS in_order",
        )
        .withColumn("is_plain", can_cast_directly("in_order", data_types))
        .withColumn("sound", validated_fields)
        .withColumns({**typed_cols, "bad_column": F.expr(bad_column_sql)})
        .withColumn("reason", F.expr("IF(bad_column IS NULL, malformed, 'bad_value')"))
        .withColumn("line_text", F.expr("IF(reason IS NULL, NULL, line_text)"))
        .selectExpr("block", *QUARANTINE_COLUMNS, *RUN_COLUMNS)
        .withColumn(
            "place_in_block", F.expr("count_if(reason IS NULL)").over(cumulative_window)
        )
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their original text and rejection reason."""
    return parsed_lines.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def accepted_runs(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid lines as runs, with a zero-based ``production_id`` ordered by file name and line number.

    This scans ``parsed_lines`` twice, so materialize it first.
    """
    accepted = parsed_lines.filter("reason IS NULL")
    block_offsets = compute_running_totals(
        accepted.groupBy(*_BLOCK_KEYS).agg(row_count("runs")),
        _BLOCK_KEYS,
        runs_so_far="runs",
    ).rows
    return accepted.join(
        materialize(block_offsets, "line_blocks"), _BLOCK_KEYS
    ).selectExpr(
        "runs_so_far - runs + place_in_block - 1 AS production_id",
        "file_name",
        "line_no",
        *RUN_COLUMNS,
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter("line_no = 1").withColumn(
        "header", F.regexp_replace("line_text", "^\ufeff", "")
    )
    return header_lines.withColumn("names", split_fields("header"))
