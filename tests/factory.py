"""Factories for synthetic production records, including deliberately dirty data."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plantloss.operators.leakage import with_leakage
from plantloss.schemas import MEASURE_COLUMNS, RUN_COLUMNS, TABLE_SCHEMAS

# Synthetic strings that are often corrupted in a round trip through files.
EDGE_CASE_TEXTS = [
    " padded ",
    "no-break ",
    'belt "B", again',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "crlf\r\nend\r",
    "\ttab",
    " ",
    "#note",
    "NaN",
    "null",
    "मोटर 🔧",
    "é",
    "é",
]


def day(number: int) -> date:
    """Return the date ``number`` days after 1 January 2025."""
    return date(2025, 1, 1) + timedelta(number)


def run(leakage: float | None = 0.0, **overrides: object) -> dict:
    """Build a run whose measures default to 0, except for ``rework_cost``, which is set to ``leakage``."""
    attributes = {
        "run_date": day(0),
        "shift": "Morning",
        "department": "Turning",
        "downtime_reason": "Setup",
    }
    ids = dict.fromkeys(["machine_id", "product_id", "operator_id", "supplier_id"], 1)
    return {
        **attributes,
        **ids,
        **dict.fromkeys(MEASURE_COLUMNS, 0),
        "rework_cost": leakage,
        **overrides,
    }


def make_message(
    message_id: int,
    production_id: int,
    revision: int = 1,
    is_void: bool = False,
    **overrides: object,
) -> dict:
    header = {
        "message_id": message_id,
        "production_id": production_id,
        "revision": revision,
        "is_void": is_void,
    }
    return {
        **({} if is_void else run(**overrides)),
        **header,
        "sent_at": datetime(2026, 1, 1),
    }


def timestamp_at_minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after 01:00 on a date when DST starts at 02:00 in many time zones."""
    return datetime(2025, 3, 30, 1) + timedelta(minutes=number)


def make_event(
    measure: str | None, minutes: float, production_id: int | None = 0
) -> dict:
    return {
        "event_id": 0,
        "production_id": production_id,
        "measure": measure,
        "started_at": timestamp_at_minute(minutes),
    }


def assign_production_ids(rows: Iterable[dict]) -> list[dict]:
    """Use the row index as the ``production_id`` of runs that lack one."""
    return [{"production_id": index, **row} for index, row in enumerate(rows)]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def runs(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, "fact_production", assign_production_ids(rows))


def make_priced_runs_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return with_leakage(runs(spark, rows))


def make_feed_df(spark: SparkSession, *messages: dict) -> DataFrame:
    return table(spark, "production_feed", messages)


def write_data(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return the path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_rule_rows(*rules: tuple[str, str, str, float]) -> list[dict]:
    return [
        dict(zip(TABLE_SCHEMAS["cascade_rules"].names, (index, *rule)))
        for index, rule in enumerate(rules)
    ]


def make_edge_case_run(rng: random.Random) -> dict:
    """Build a random run. Measures use a few round values so that ties, zeros and boundary values are common."""
    is_hot_key = rng.random() < 1 / 3
    row = {
        **{
            name: rng.choice([-2, 0, 0, 1, 2, 3, 5, 8, 40, 100, 250])
            for name in MEASURE_COLUMNS
        },
        "run_date": day(
            rng.choice([rng.randrange(-40, 100), rng.randrange(200, 420, 10)])
        ),
        "machine_id": 1 if is_hot_key else rng.choice([*range(-1, 13), 2**40]),
        "product_id": 1 if is_hot_key else rng.choice([0, 2, 2, 3, rng.randrange(30)]),
        "operator_id": rng.randrange(6),
        "supplier_id": rng.randrange(4),
        "shift": rng.choice(["Morning", "Morning", "Night", "Night", "night", ""]),
        "department": rng.choice(["Turning", "Coating", "Coating ", ""]),
        "downtime_reason": rng.choice(
            [
                "Breakdown",
                "Breakdown",
                "Maintenance",
                "Setup",
                "",
                rng.choice(EDGE_CASE_TEXTS),
            ]
        ),
        "downtime_hrs": rng.choice([0, -0.25, *[round(rng.paretovariate(1.5), 2)] * 4]),
        "rejection_rate": round(rng.betavariate(1, 20), 3),
        "rework_cost": rng.choice([0, 0, 50, 2500, 9000, -20000]),
    }
    return {name: None if rng.random() < 0.015 else row[name] for name in RUN_COLUMNS}


def make_edge_case_tables(seed: int = 1, size: int = 600) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rows = [make_edge_case_run(rng) for _ in range(size)]
    rows += [*rng.choices(rows[:10], k=25), {}, {}]
    rows += [
        run(7000.1, machine_id=machine_id, product_id=50, run_date=day(n))
        for machine_id in (20, 21)
        for n in range(50)
    ]
    rows += [
        run(None, machine_id=22, downtime_hrs=None),
        run(-5.0, machine_id=23, run_date=None),
    ]
    rng.shuffle(rows)
    production_ids = rng.sample(range(-(2**20), 2**45), len(rows))

    messages = []
    feed_production_ids = [*production_ids[:40], *range(2**50, 2**50 + 60)]
    for message_id in rng.sample(range(10_000), 220):
        header = (
            message_id,
            rng.choice(feed_production_ids),
            rng.randrange(1, 4),
            rng.random() < 0.15,
        )
        messages.append(make_message(*header, **make_edge_case_run(rng)))
    messages += rng.choices(messages, k=30)
    rng.shuffle(messages)

    def make_random_rows(
        table_name: str, keys: Iterable[int], *column_choices: list
    ) -> list[dict]:
        return [
            dict(
                zip(
                    TABLE_SCHEMAS[table_name].names,
                    (key, *map(rng.choice, column_choices)),
                )
            )
            for key in keys
        ]

    machine_ids = [*range(1, 12), 20, 21, 22, 99]
    install_dates = [day(-900), day(30), None]
    skill_levels = ["Low", "High", None]
    preferred_shifts = ["Morning", "Night", None]
    return {
        "fact_production": [
            {**row, "production_id": production_id}
            for row, production_id in zip(rows, production_ids)
        ],
        "production_feed": messages,
        "dim_machine": make_random_rows(
            "dim_machine",
            machine_ids,
            ["Press", "press", None],
            install_dates,
            [7, 28, None],
        ),
        "dim_product": make_random_rows(
            "dim_product",
            range(1, 35),
            ["Hinge", "Axle", None],
            ["Frame"],
            [5, 9, None],
            [7, 20],
        ),
        "dim_supplier": make_random_rows(
            "dim_supplier", range(1, 6), ["Alder", "Birch", None], [4.5], ["Quay"]
        ),
        "dim_operator": make_random_rows(
            "dim_operator", range(1, 8), ["Pat"], skill_levels, preferred_shifts
        ),
        "cascade_rules": make_rule_rows(
            ("loop", "downtime_hrs", "overtime_hours", 0.5),
            ("loop", "overtime_hours", "downtime_hrs", 0.75),
            ("loop", "overtime_hours", "overtime_hours", -0.1),
            ("Loop", "rejected_units", "fuel_consumption", 0.25),
            ("Loop", "rejected_units", "fuel_consumption", 0.25),
            ("Loop", "Downtime_Hrs", "rework_units", 1.0),
            ("it's `odd`", "downtime_hrs", "machine_id", 1.0),
        ),
        "loss_events": make_random_rows(
            "loss_events",
            range(1500),
            [*production_ids[:300], *[production_ids[0]] * 150, 7, None],
            3 * ["downtime_hrs", "overtime_hours", "rework_units"]
            + ["energy_cost", "shift", "Downtime_hrs", None],
            [
                *(
                    datetime(2025, 3, 30, 1) + timedelta(seconds=450.5 * step)
                    for step in range(20)
                ),
                None,
            ],
        ),
        "service_log": make_random_rows(
            "service_log",
            range(30),
            [*range(15), None],
            [*map(day, (50, 405, 4000)), None],
            [9],
        ),
        "crew_calendar": [
            {
                "crew_id": crew_id,
                "work_date": day(day_offset),
                "slots": rng.choice([None, -1, 0, 1, 2]),
            }
            for crew_id in (1, 2)
            for day_offset in range(405, 440)
        ],
    }
