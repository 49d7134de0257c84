"""Tests for CSV ingestion (against a reference parser) and export (by round trip). All malformed lines are synthetic."""

import csv
import io
import itertools
import math
import random
import re
from datetime import date
from fractions import Fraction

import pytest

from plantloss.functions import csv_text
from plantloss.operators import csv_lines
from plantloss.plans import exports, ingest
from plantloss.queries import loading
from plantloss.schemas import (
    BIGINT,
    CSV_HEADERS,
    DATE,
    DOUBLE,
    RUN_COLUMNS,
    RUN_COLUMN_TYPES,
    STRING,
    SchemaError,
)
from plantloss.sources import csv_files
from plantloss.sources.scratch import materialize
from plantloss.sources.tables import read_table
from tests import factory
from tests.compare import assert_tables_equal

HEADER_NAMES = list(CSV_HEADERS.values())
HEADER = ",".join(HEADER_NAMES)

VALID_VALUES = {
    DATE: {"2024-02-29": date(2024, 2, 29), "1500-03-01": date(1500, 3, 1)},
    DOUBLE: {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "1e-999": 0.0,
        "9" * 30: 1e30,
    },
    BIGINT: {
        **dict.fromkeys(
            [
                "12",
                "+012",
                "12.0",
                "12.",
                "1.2e1",
                "1200e-2",
                "12." + "0" * 60,
                "0" * 60 + "12",
            ],
            12,
        ),
        "-0.0": 0,
        "0e999": 0,
        "1e18": 10**18,
        f"{2**63 - 1}.000": 2**63 - 1,
        str(-(2**63)): -(2**63),
    },
}
INVALID_VALUES = {
    DATE: [
        "2025-02-29",
        "2025-13-01",
        "2025-1-01",
        "2025-01-01 ",
        "2025-01-01T00",
        "0000-01-01",
        "2025",
    ],
    DOUBLE: [
        "1e999",
        "9" * 400,
        "Infinity",
        "nan",
        " 1",
        "1d",
        "0x10",
        "1_0",
        ".",
        "-",
        "e5",
        "1e",
        "\u0661",
    ],
    BIGINT: [
        str(2**63),
        "1e19",
        "12.5",
        "0.1",
        "1." + "0" * 50 + "1",
        "0." + "9" * 50,
        "1e-999",
        "12 ",
        "1L",
    ],
}
EXPECTED_PARSED_VALUES = {
    dtype: VALID_VALUES[dtype] | dict.fromkeys(INVALID_VALUES[dtype])
    for dtype in VALID_VALUES
}


def make_csv_line(header_names=HEADER_NAMES, **overrides):
    """Build a valid CSV line for the given header, overriding selected fields with raw text."""
    return ",".join(
        overrides.get(name, "2025-01-01" if name == "date" else "1")
        for name in header_names
    )


def split(line):
    fields = next(csv.reader([line]), [])
    remaining = line + ","
    for field in fields:
        quoted = '"' + field.replace('"', '""') + '",'
        expected_prefix = (
            quoted if remaining.startswith('"') or '"' in field else field + ","
        )
        if not remaining.startswith(expected_prefix):
            return []
        remaining = remaining.removeprefix(expected_prefix)
    return fields


def parse_value(text, dtype):
    if text in ("", "NaN"):
        return None
    if dtype == STRING:
        return text
    if dtype == DATE and re.fullmatch("....-..-..", text):
        return date.fromisoformat(text)
    if (
        dtype != DATE
        and set(text) <= set("0123456789+-.eE")
        and math.isfinite(float(text))
    ):
        if dtype == DOUBLE:
            return float(text)
        if Fraction(text).is_integer() and -(2**63) <= Fraction(text) < 2**63:
            return int(Fraction(text))
    raise ValueError(text)


def load_line_by_line(lines):
    headers = {
        file_name: split(text.removeprefix("\ufeff"))
        for file_name, line_no, text in lines
        if line_no == 1
    }
    accepted, rejected = [], []
    for file_name, line_no, text in sorted(
        row for row in lines if row[1] > 1 and row[2]
    ):
        header, fields, values = headers.get(file_name, []), split(text), []
        if any(header.count(required_name) != 1 for required_name in HEADER_NAMES):
            rejected.append((file_name, line_no, "bad_header", None, text))
        elif len(fields) != len(header):
            rejected.append((file_name, line_no, "bad_shape", None, text))
        else:
            try:
                for column, dtype in RUN_COLUMN_TYPES.items():
                    values.append(
                        parse_value(fields[header.index(CSV_HEADERS[column])], dtype)
                    )
                accepted.append((len(accepted), file_name, line_no, *values))
            except ValueError:
                rejected.append(
                    (file_name, line_no, "bad_value", RUN_COLUMNS[len(values)], text)
                )
    return accepted, rejected


def make_dirty_files():
    shuffled = [
        "note",
        *random.Random(0).sample(HEADER_NAMES, len(HEADER_NAMES)),
        "note",
    ]
    texts = [
        '"a, ""b"""',
        '""',
        '"NaN"',
        "nan",
        " x ",
        "\\",
        '"\\"',
        '"' + 'x"",' * 20_000 + '"',
    ]
    texts += ['a"b', '"a"b', '"a', '"""']
    columns = {DATE: "date", DOUBLE: "energy_cost", BIGINT: "machine_id"}
    return {
        "a.csv": [
            HEADER,
            make_csv_line(),
            "",
            make_csv_line(),
            HEADER,
            make_csv_line() + ",",
            "1,2",
            " ",
            "," * 27,
            make_csv_line(date="x", shift="y"),
        ],
        "B b+%20.csv": [
            "\ufeff" + ",".join(f'"{name}"' for name in shuffled),
            make_csv_line(shuffled, product_id='"7"'),
        ],
        "texts.csv": [HEADER, *[make_csv_line(downtime_reason=text) for text in texts]],
        "values.csv": [
            HEADER,
            *[
                make_csv_line(**{columns[dtype]: text})
                for dtype in columns
                for text in EXPECTED_PARSED_VALUES[dtype]
            ],
        ],
        "order.csv": [
            ",".join(shuffled),
            make_csv_line(shuffled, fuel_consumption="x", operator_id="y"),
        ],
        "extra.csv": [",".join(shuffled), make_csv_line(shuffled, note="?")],
        "missing.csv": [
            ",".join(HEADER_NAMES[1:]),
            make_csv_line(HEADER_NAMES[1:]),
            '"',
        ],
        "twice.csv": [HEADER + ",shift", make_csv_line() + ",1"],
        "only_header.csv": [HEADER],
        "blank_header.csv": ["", HEADER, make_csv_line()],
    }


def to_line_rows(files):
    return [
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def parse_single_fields(spark, raw_values, dtype):
    """Return two text-to-value dicts: all inputs after validation, and only those eligible for the direct-cast fast path."""
    raw_df = spark.createDataFrame(
        [(text, [text]) for text in raw_values], "text string, fields array<string>"
    )
    validated_df = raw_df.withColumn(
        "sound", csv_text.validate_fields("fields", [dtype])[0]
    )
    fast_path_df = raw_df.filter(
        csv_text.can_cast_directly("fields", [dtype])
    ).selectExpr("text", "text AS sound")
    return [
        dict(df.selectExpr("text", csv_text.cast_field("sound", dtype)).collect())
        for df in (validated_df, fast_path_df)
    ]


def write_files(folder, files, line_ending="\n"):
    folder.mkdir()
    for file_name, lines in files.items():
        (folder / file_name).write_text(
            "".join(line + line_ending for line in lines), encoding="utf-8", newline=""
        )
    return str(folder)


@pytest.mark.parametrize("is_ansi", [True, False])
@pytest.mark.parametrize("kind", EXPECTED_PARSED_VALUES, ids=str)
def test_parses_values_strictly(spark, configure, kind, is_ansi):
    configure("spark.sql.ansi.enabled", is_ansi)
    validated, fast_path = parse_single_fields(
        spark, EXPECTED_PARSED_VALUES[kind], kind
    )
    assert (
        validated == EXPECTED_PARSED_VALUES[kind]
        and fast_path.items() <= validated.items()
    )


@pytest.mark.parametrize("kind", [BIGINT, DOUBLE, DATE, STRING], ids=str)
def test_fast_path_accepts_only_values_valid_under_strict_parsing(spark, kind):
    raw_values = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("-.07", repeat=length)
    ]
    raw_values += ["NaN", *("9" * digits for digits in (18, 19, 309))]
    raw_values += [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2024)
        for month in range(14)
        for day in range(33)
    ]
    _, fast_path = parse_single_fields(spark, raw_values, kind)
    assert fast_path == {text: parse_value(text, kind) for text in fast_path}
    assert len(fast_path) == 1 + 2 * 365 if kind == DATE else len(fast_path) > 60


def test_dirty_lines_match_reference_parser(spark):
    lines = to_line_rows(
        {
            **make_dirty_files(),
            "\uffee.csv": [HEADER, make_csv_line()],
            "😀.csv": [HEADER, make_csv_line()],
        }
    )
    lines.append(("headless.csv", 2, make_csv_line()))
    lines_df = spark.createDataFrame(
        lines, "file_name string, line_no bigint, line_text string"
    )
    parsed_df = materialize(csv_lines.parse(lines_df, lines_per_block=3), "parsed")
    accepted, rejected = load_line_by_line(lines)
    assert sorted(csv_lines.accepted_runs(parsed_df).collect()) == accepted
    assert sorted(csv_lines.rejected_lines(parsed_df).collect()) == rejected
    assert {reason for _, _, reason, _, _ in rejected} == {
        "bad_header",
        "bad_shape",
        "bad_value",
    }


def test_typical_lines_match_reference_parser(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    accepted, rejected = load_line_by_line(
        read_table(spark, data_dir, "production_csv").collect()
    )
    assert sorted(loading.ingest_production_csv(spark, data_dir).collect()) == accepted
    assert sorted(loading.ingest_rejected_lines(spark, data_dir).collect()) == rejected


def test_folder_load_preserves_file_order_regardless_of_partitioning(
    spark, configure, tmp_path
):
    files = {
        **make_dirty_files(),
        "long.csv": [
            HEADER,
            *[make_csv_line(machine_id=str(machine_id)) for machine_id in range(900)],
        ],
    }
    accepted, rejected = load_line_by_line(to_line_rows(files))
    for line_ending, max_partition_bytes in [("\n", "128m"), ("\r\n", "9k")]:
        configure("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        result = ingest.load_files(
            spark,
            write_files(tmp_path / max_partition_bytes, files, line_ending),
            str(tmp_path / "loaded"),
        )
        assert sorted(result.runs.collect()) == accepted
        assert sorted(result.rejected.collect()) == rejected


def test_rejects_duplicate_file_names(spark, tmp_path):
    for plant in ("north", "south"):
        write_files(tmp_path / plant, {"runs.csv": [HEADER, make_csv_line()]})
    with pytest.raises(SchemaError, match="2 files named runs.csv"):
        csv_files.read_lines(spark, f"{tmp_path}/*/runs.csv")


def test_read_production_raises_on_malformed_raw_csv_line(spark, tmp_path):
    source = write_files(
        tmp_path / "raw",
        {"runs.csv": [HEADER, make_csv_line(), make_csv_line(rework_units="two")]},
    )
    with pytest.raises(SchemaError, match="runs.csv, line 3: bad_value rework_units"):
        ingest.read_production(spark, source, "raw-csv")


def test_export_round_trips_and_is_readable_by_standard_csv_parser(spark, tmp_path):
    rng = random.Random(2)
    texts = [*factory.EDGE_CASE_TEXTS, "x," * 50_000]
    texts += [
        "".join(rng.choices("a ,\"\\\n\r\t#'\0\ufeff ", k=rng.randint(1, 5)))
        for _ in range(600)
    ]
    numeric_edge_cases = {
        "energy_cost": 0.1 + 0.2,
        "material_cost": -1.7e308,
        "downtime_hrs": 5e-324,
        "machine_id": 2**63 - 1,
    }
    rows = [
        factory.run(shift=text, downtime_reason=text, **numeric_edge_cases)
        for text in texts
    ]
    runs_df = factory.runs(
        spark, [*rows, {}, factory.run(shift=None, run_date=date(1, 1, 1))]
    )
    assert_tables_equal(exports.export_production(runs_df, str(tmp_path)), runs_df)

    records = []
    for part_file in tmp_path.glob("*.csv"):
        header, *part_records = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline=""), strict=True
        )
        assert header == ["production_id", *HEADER_NAMES]
        records += part_records
    assert {int(record[0]): record[4] for record in records} == dict(
        enumerate([*texts, "", ""])
    )


def test_export_overwrites_previous_output(spark, tmp_path):
    exports.export_cascade(factory.runs(spark, [factory.run()] * 5), str(tmp_path))
    exports.export_cascade(factory.runs(spark, [factory.run(shift="")]), str(tmp_path))
    assert [
        row.shift for row in csv_files.read_cascade(spark, str(tmp_path)).collect()
    ] == [None]


def test_read_cascade_returns_none_if_missing_or_incomplete_and_raises_on_schema_mismatch(
    spark, tmp_path
):
    assert csv_files.read_cascade(spark, str(tmp_path / "absent")) is None
    wrong_schema_dir = write_files(
        tmp_path / "wrong", {"other.csv": ["a,b,c,d,e,f,g,h", "1,2,3,4,5,6,7,8"]}
    )
    assert csv_files.read_cascade(spark, wrong_schema_dir) is None
    (tmp_path / "wrong" / "_SUCCESS").touch()
    with pytest.raises(Exception, match="other.csv"):
        csv_files.read_cascade(spark, wrong_schema_dir).collect()
