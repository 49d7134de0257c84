"""Register the production fact table and its three dimension tables for querying with Spark SQL."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.concurrency import run_concurrently
from plantloss.functions.aggregates import row_count, total
from plantloss.schemas import SchemaError
from plantloss.sources import files
from plantloss.sources.outputs import write_table
from plantloss.sources.tables import read_table

FACT_TABLE = "fact_production"
DIMENSION_KEYS = {
    "dim_machine": "machine_id",
    "dim_product": "product_id",
    "dim_supplier": "supplier_id",
}
STAR_TABLES = [FACT_TABLE, *DIMENSION_KEYS]

# Table property that marks tables created by a previous load as safe to replace.
_OWNERSHIP_PROPERTY = "plantloss.loaded"


def register(spark: SparkSession, data_dir: str) -> None:
    """Register the four tables in ``data_dir`` as temporary views, without copying the data."""
    run_concurrently(
        spark,
        lambda name: read_table(spark, data_dir, name).createOrReplaceTempView(name),
        STAR_TABLES,
    )


def load(spark: SparkSession, data_dir: str, location: str, database: str) -> DataFrame:
    """Validate the four tables, write them to ``database`` under ``location`` and return a referential integrity report.

    Nothing is written unless every check passes. A rerun replaces the tables.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError(f"{database!r} is not a plain database name")

    def read_and_validate(name: str) -> DataFrame:
        _require_replaceable(spark, f"{database}.{name}")
        table = read_table(spark, data_dir, name)
        if name in DIMENSION_KEYS:
            _require_unique_key(table, name, DIMENSION_KEYS[name])
        return table

    def write_and_register(name: str) -> None:
        table_path = files.join(database_path, name)
        schema_ddl = write_table(tables[name], table_path).schema.toDDL()
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(
            f"CREATE TABLE {database}.{name} ({schema_ddl}) USING parquet"
            f" LOCATION {_quote_sql_string(table_path)} TBLPROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true')"
        )

    tables = dict(
        zip(STAR_TABLES, run_concurrently(spark, read_and_validate, STAR_TABLES))
    )
    database_path = files.qualify_path(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(database_path)}"
    )
    run_concurrently(spark, write_and_register, STAR_TABLES)
    return join_report(
        {name: spark.table(f"{database}.{name}") for name in STAR_TABLES}
    )


def join_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, per dimension, counts of null and orphaned foreign keys and unreferenced rows."""
    fact = tables[FACT_TABLE]
    table_stats = [
        fact.agg(F.lit(FACT_TABLE).alias("table_name"), row_count("row_count"))
    ]
    for name, key in DIMENSION_KEYS.items():
        dimension_keys = tables[name].selectExpr(key, "true AS is_member")
        reference_counts = (
            fact.groupBy(key).agg(row_count("refs")).join(dimension_keys, key, "full")
        )
        table_stats.append(
            reference_counts.agg(
                F.lit(name).alias("table_name"),
                row_count("row_count", "is_member"),
                total("null_refs", f"IF({key} IS NULL, refs, 0)"),
                total(
                    "unknown_refs",
                    f"IF({key} IS NOT NULL AND is_member IS NULL, refs, 0)",
                ),
                row_count("unused_rows", "refs IS NULL"),
            )
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_stats
    )


def _require_replaceable(spark: SparkSession, table_name: str) -> None:
    if spark.catalog.tableExists(table_name) and _OWNERSHIP_PROPERTY not in dict(
        spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
    ):
        raise FileExistsError(
            f"not replacing {table_name}: it was not made by an earlier load"
        )


def _require_unique_key(dimension: DataFrame, table_name: str, key: str) -> None:
    if (
        violation := dimension.groupBy(key)
        .count()
        .filter(f"count > 1 OR {key} IS NULL")
        .first()
    ):
        raise SchemaError(
            f"{table_name}: {key} must be present and unique, but {violation['count']} rows have {violation[key]}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
