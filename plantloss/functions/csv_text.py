"""Strict CSV parsing. Values that cannot be parsed exactly become null, so the caller can report the reason.

Spark's CSV reader and casts are too permissive for a load that must account for every line: they
repair quoting, trim spaces, and accept ``Infinity``, ``1d`` or ``2025-1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plantloss.schemas import BIGINT, DATE, DOUBLE, STRING

# Strings that represent a missing value, as a SQL list.
MISSING_VALUES_SQL = "('', 'NaN')"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"

# Formats that are always safe to cast: numbers cannot overflow, and dates exclude February 29.
_FAST_PATH_PATTERNS = {
    BIGINT: r"(?:-?+\d{1,18}+(?:\.0)?+)?+",
    DOUBLE: r"(?:-?+\d{1,18}+(?:\.\d*+)?+)?+",
    DATE: r"(?:[12]\d{3}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01]))?+",
    STRING: r"(?!NaN)[^,]*+",
}


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    return F.expr(f"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'{_LINE_PATTERN}' THEN transform(
                regexp_extract_all(concat(',', {line}), r',({_FIELD_PATTERN})'),
                field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
        END""")


def can_cast_directly(fields: str, data_types: Sequence[DataType]) -> Column:
    """Check with a single regex match whether all of a line's fields can be passed to ``cast_field`` unchanged."""
    return F.concat_ws(",", fields).rlike(
        rf"^{','.join(_FAST_PATH_PATTERNS[dtype] for dtype in data_types)}\z"
    )


def validate_fields(fields: str, data_types: Sequence[DataType]) -> Column:
    """Validate and normalize each field for ``cast_field``. Missing values become empty and invalid ones null."""
    checks = {
        BIGINT: f"string({_parse_integer_sql('field')})",
        DOUBLE: f"IF(field RLIKE r'{_DECIMAL_PATTERN}' AND abs(try_cast(field AS double)) < double('Infinity'), field, NULL)",
        DATE: f"IF(field RLIKE r'{_DATE_PATTERN}' AND try_cast(field AS date) IS NOT NULL, field, NULL)",
    }
    indices = {
        dtype: ", ".join(
            str(i) for i, field_type in enumerate(data_types) if field_type == dtype
        )
        for dtype in checks
    }
    when_clauses = " ".join(
        f"WHEN place IN ({indices[dtype]}) THEN {check}"
        for dtype, check in checks.items()
        if indices[dtype]
    )
    case_expr = (
        f"CASE WHEN field IN {MISSING_VALUES_SQL} THEN '' {when_clauses} ELSE field END"
    )
    return F.expr(f"transform({fields}, (field, place) -> {case_expr})")


def cast_field(field: str, data_type: DataType) -> str:
    """Return SQL that casts a validated field to ``data_type``."""
    value_expr = f"substring_index({field}, '.', 1)" if data_type == BIGINT else field
    return f"IF({field} = '', NULL, CAST({value_expr} AS {data_type.simpleString()}))"


def _parse_integer_sql(field: str) -> str:
    """Return SQL that parses a 64-bit integer in any decimal notation, such as ``12``, ``12.0`` or ``1.2e1``.

    A number is an integer if rounding preserves its significant digits. This check is exact at any length,
    whereas comparing doubles would accept ``1.00000000000000001``.
    """
    rounded = f"try_cast(try_cast({field} AS decimal(20, 0)) AS bigint)"
    return f"""
        CASE
            WHEN {field} RLIKE r'^{_FAST_PATH_PATTERNS[BIGINT]}\\z' THEN {cast_field(field, BIGINT)}
            WHEN {field} NOT RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
            WHEN {_significant_digits_sql(field)} = '' THEN 0L
            WHEN abs(try_cast({field} AS double)) NOT BETWEEN 1 AND 1e19 THEN NULL
            WHEN {_significant_digits_sql(field)} = {_significant_digits_sql(f"string({rounded})")} THEN {rounded}
        END"""


def _significant_digits_sql(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"
