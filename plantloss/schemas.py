"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT, STRING = IntegerType(), StringType()


class SchemaError(ValueError):
    """Raised when a table does not have the required columns, types or keys."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns of a production run, in table order.
RUN_COLUMN_TYPES: dict[str, DataType] = {
    "run_date": DATE,
    "product_id": BIGINT,
    "machine_id": BIGINT,
    "shift": STRING,
    "operator_id": BIGINT,
    "supplier_id": BIGINT,
    "department": STRING,
    "planned_quantity": BIGINT,
    "actual_quantity": BIGINT,
    "production_time_hrs": DOUBLE,
    "standard_material_usage": DOUBLE,
    "actual_material_usage": DOUBLE,
    "material_waste": DOUBLE,
    "material_cost": DOUBLE,
    "rejected_units": BIGINT,
    "rejection_rate": DOUBLE,
    "rework_units": BIGINT,
    "rework_cost": DOUBLE,
    "downtime_hrs": DOUBLE,
    "downtime_reason": STRING,
    "maintenance_cost": DOUBLE,
    "energy_consumption_kwh": DOUBLE,
    "energy_cost": DOUBLE,
    "overtime_hours": DOUBLE,
    "overtime_cost": DOUBLE,
    "transportation_cost": DOUBLE,
    "fuel_consumption": DOUBLE,
    "total_production_cost": DOUBLE,
}
RUN_COLUMNS = list(RUN_COLUMN_TYPES)
MEASURE_COLUMNS = [
    name
    for name, dtype in RUN_COLUMN_TYPES.items()
    if isinstance(dtype, NumericType) and not name.endswith("_id")
]

# Composite keys: a problem is identified by a machine-product pair plus a shift and a downtime reason.
MACHINE_PRODUCT_KEY = ["machine_id", "product_id"]
PROBLEM_KEY = [*MACHINE_PRODUCT_KEY, "shift", "downtime_reason"]

# Tombstone flag: true on a message or stored row that deletes its key.
VOID_COLUMN = "is_void"

# Maps each run column to its CSV header.
CSV_HEADERS = {name: "date" if name == "run_date" else name for name in RUN_COLUMNS}

FACT_PRODUCTION = build_schema(production_id=BIGINT, **RUN_COLUMN_TYPES)

CASCADE_IMPACTS = build_schema(
    production_id=BIGINT,
    machine_id=BIGINT,
    product_id=BIGINT,
    shift=STRING,
    direct_loss=DOUBLE,
    indirect_loss=DOUBLE,
    total_cascade_loss=DOUBLE,
    downtime_reason=STRING,
)

TABLE_SCHEMAS = {
    "fact_production": FACT_PRODUCTION,
    "production_feed": build_schema(
        message_id=BIGINT,
        sent_at=TimestampNTZType(),
        production_id=BIGINT,
        revision=INT,
        is_void=BOOLEAN,
        **RUN_COLUMN_TYPES,
    ),
    "production_csv": build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING),
    "dim_machine": build_schema(
        machine_id=BIGINT,
        machine_type=STRING,
        installation_date=DATE,
        maintenance_interval_days=BIGINT,
    ),
    "dim_product": build_schema(
        product_id=BIGINT,
        product_name=STRING,
        product_category=STRING,
        standard_cost=DOUBLE,
        selling_price=DOUBLE,
    ),
    "dim_supplier": build_schema(
        supplier_id=BIGINT,
        supplier_name=STRING,
        supplier_rating=DOUBLE,
        supplier_location=STRING,
    ),
    "dim_operator": build_schema(
        operator_id=BIGINT,
        operator_name=STRING,
        skill_level=STRING,
        shift_preference=STRING,
    ),
    "cascade_rules": build_schema(
        rule_id=BIGINT, rule_set=STRING, cause=STRING, effect=STRING, coefficient=DOUBLE
    ),
    "loss_events": build_schema(
        event_id=BIGINT,
        production_id=BIGINT,
        measure=STRING,
        started_at=TimestampNTZType(),
    ),
    "service_log": build_schema(
        service_id=BIGINT, machine_id=BIGINT, service_date=DATE, cost=DOUBLE
    ),
    "crew_calendar": build_schema(crew_id=BIGINT, work_date=DATE, slots=BIGINT),
}

# Maps each target type to the source types that may be cast to it.
_CASTABLE_TYPES = {
    BIGINT: (IntegralType,),
    INT: (IntegralType,),
    DOUBLE: (NumericType,),
    DATE: (TimestampNTZType,),
    TimestampNTZType(): (TimestampType,),
}


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select exactly the columns in ``schema`` and cast them to their declared types, or raise ``SchemaError``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    errors = []
    for field in schema:
        actual = actual_types.get(field.name)
        expected = field.dataType
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and not isinstance(
            actual, (NullType, *_CASTABLE_TYPES.get(expected, ()))
        ):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *[f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}" for c in schema]
    )
