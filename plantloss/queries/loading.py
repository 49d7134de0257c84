"""Production data ingestion and export. Each query writes its table, then reads it back and returns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantloss.plans import exports, ingest, star_schema
from plantloss.plans.deliveries import DeliveryStore
from plantloss.queries.inputs import PRICED_RUNS_SQL
from plantloss.queries.priority import PRIORITY_SCORES_SQL
from plantloss.queries.summaries import RUN_LEAKAGE_SQL
from plantloss.schemas import CSV_HEADERS, RUN_COLUMN_TYPES
from plantloss.sources.scratch import allocate_scratch_path
from plantloss.sources.tables import read_runs, read_table


def ingest_production_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid raw CSV lines into typed production runs, assigning IDs in file order."""
    return ingest.load_lines(
        read_table(spark, data_dir, "production_csv"),
        allocate_scratch_path(spark, "load"),
    ).runs


def ingest_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw CSV lines that fail validation and return them with the rejection reason."""
    return ingest.quarantine_lines(
        read_table(spark, data_dir, "production_csv"),
        allocate_scratch_path(spark, "load"),
    )


def ingest_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion results for each CSV file: run count, ID range, rejected line counts and header errors."""
    store = DeliveryStore(spark, allocate_scratch_path(spark, "deliveries"))
    store.add_lines(read_table(spark, data_dir, "production_csv"))
    return store.read_ledger()


_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

# Unlike the Spark loader, this query validates integers only to double precision.
INGEST_FILE_LEDGER_SQL = rf"""
    WITH wanted AS (
        SELECT unnest({list(CSV_HEADERS.values())}) AS heading, unnest(range({len(CSV_HEADERS)})) AS place,
            unnest({[data_type.simpleString() for data_type in RUN_COLUMN_TYPES.values()]}) AS kind
    ), split AS (
        SELECT *, if(line_no = 1, regexp_replace(line_text, '^' || chr(65279), ''), line_text) AS bare,
            if(regexp_full_match(bare, '{_CSV_FIELD}(,{_CSV_FIELD})*'), [
                if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || bare, ',{_CSV_FIELD}', 1)], NULL) AS fields
        FROM production_csv
    ), headers AS (
        SELECT file_name, any_value(fields) AS headings,
            string_agg(heading, ',' ORDER BY place) FILTER (mentions = 0) AS missing_columns,
            string_agg(heading, ',' ORDER BY place) FILTER (mentions > 1) AS repeated_columns
        FROM (
            SELECT *, coalesce(len([field FOR field IN fields IF field = heading]), 0) AS mentions
            FROM split, wanted WHERE line_no = 1)
        GROUP BY file_name
    ), verdicts AS (
        SELECT file_name, line_no, min(CASE
            WHEN headings IS NULL OR coalesce(missing_columns, repeated_columns) IS NOT NULL THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(headings) THEN 'bad_shape'
            WHEN kind = 'string' OR field IN ('', 'NaN') THEN 'run'
            WHEN kind = 'date' THEN if(try_cast(field AS DATE)::VARCHAR = field AND len(field) = 10, 'run', 'bad_value')
            WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(amount)
                AND (kind = 'double' OR amount = floor(amount) AND abs(amount) < 2 ** 63) THEN 'run'
            ELSE 'bad_value' END) AS verdict
        FROM (
            SELECT *, fields[list_position(headings, heading)] AS field, try_cast(field AS DOUBLE) AS amount
            FROM split LEFT JOIN headers USING (file_name), wanted WHERE line_no > 1 AND line_text != '')
        GROUP BY file_name, line_no
    ), counted AS (
        SELECT file_name, max(line_no) AS last_line_no, count(*) FILTER (verdict = 'run') AS runs,
            count(*) FILTER (verdict = 'bad_header') AS bad_header,
            count(*) FILTER (verdict = 'bad_shape') AS bad_shape, count(*) FILTER (verdict = 'bad_value') AS bad_value
        FROM production_csv LEFT JOIN verdicts USING (file_name, line_no) GROUP BY file_name
    )
    SELECT counted.*, (sum(runs) OVER (ORDER BY file_name) - nullif(runs, 0))::BIGINT AS first_production_id,
        first_production_id + runs - 1 AS last_production_id, missing_columns, repeated_columns
    FROM counted LEFT JOIN headers USING (file_name)"""


def production_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the production table as CSV for BI tools and databases, preserving all values and IDs."""
    return exports.export_production(
        read_runs(spark, data_dir), allocate_scratch_path(spark, "production")
    )


PRODUCTION_CSV_EXPORT_SQL = """
    SELECT * REPLACE (
        nullif(shift, '') AS shift, nullif(department, '') AS department,
        nullif(downtime_reason, '') AS downtime_reason)
    FROM fact_production"""


def cascade_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export direct and indirect loss per run as CSV, using the default cascade rules."""
    return exports.export_cascade(
        read_runs(spark, data_dir), allocate_scratch_path(spark, "cascade")
    )


CASCADE_EXPORT_SQL = f"""
    SELECT production_id, machine_id, product_id, nullif(shift, '') AS shift, total_leakage AS direct_loss,
        indirect_loss, total_cascade_loss, nullif(downtime_reason, '') AS downtime_reason
    FROM {PRICED_RUNS_SQL}"""


def enriched_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the production table enriched with calendar, leakage and priority columns for dashboards and BI."""
    return exports.export_enriched(
        read_runs(spark, data_dir), allocate_scratch_path(spark, "enriched")
    )


ENRICHED_FACT_EXPORT_SQL = f"""
    SELECT * EXCLUDE (lost_prod) FROM fact_production
    JOIN ({RUN_LEAKAGE_SQL}) USING (production_id)
    JOIN (SELECT production_id, priority_score, priority_level FROM ({PRIORITY_SCORES_SQL})) USING (production_id)"""


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and three dimension tables into a scratch database and report referential integrity."""
    return star_schema.load(
        spark,
        data_dir,
        allocate_scratch_path(spark, "star"),
        database="plantloss_scratch",
    )


STAR_SCHEMA_LOAD_SQL = " UNION ALL BY NAME ".join(
    [
        "SELECT 'fact_production' AS table_name, count(*) AS row_count FROM fact_production",
        *(
            f"""
        SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count,
            (SELECT count(*) FROM fact_production WHERE {key} IS NULL) AS null_refs,
            (SELECT count({key}) FROM fact_production ANTI JOIN {name} USING ({key})) AS unknown_refs,
            (SELECT count(*) FROM {name} ANTI JOIN fact_production USING ({key})) AS unused_rows"""
            for name, key in star_schema.DIMENSION_KEYS.items()
        ),
    ]
)
