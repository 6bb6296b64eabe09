"""Schemas and accepted values for the raw tables, and schema drift detection."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast.errors import SchemaDriftError

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(10, 4)
TIME = TimestampNTZType()

# Accepted values for categories, states and event types.
CATEGORIES = ("FOODS", "HOUSEHOLD", "HOBBIES")
STATES = ("CA", "TX", "WI")
EVENT_TYPES = ("Sporting", "Cultural", "National", "Religious")

EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")
SNAP_FLAGS = {state: f"snap_{state.lower()}" for state in STATES}


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


RAW_SCHEMAS = {
    "calendar": _schema(
        date=TEXT,
        wm_yr_wk=LONG,
        weekday=TEXT,
        wday=INTEGER,
        month=INTEGER,
        year=INTEGER,
        d=TEXT,
        **dict.fromkeys(EVENT_COLUMNS, TEXT),
        **dict.fromkeys(SNAP_FLAGS.values(), INTEGER),
        loaded_at=TIME,
    ),
    "sell_prices": _schema(
        store_id=TEXT, item_id=TEXT, wm_yr_wk=LONG, sell_price=PRICE, loaded_at=TIME
    ),
    "sales_train": _schema(
        id=TEXT,
        item_id=TEXT,
        dept_id=TEXT,
        cat_id=TEXT,
        store_id=TEXT,
        state_id=TEXT,
        d=TEXT,
        sales=INTEGER,
        loaded_at=TIME,
    ),
    "forecast_raw_output": _schema(
        series=TEXT, ts=TIME, forecast=DOUBLE, lower_bound=DOUBLE, upper_bound=DOUBLE
    ),
}

# The column whose sum serves as each table's control total.
CONTROL_COLUMNS = {
    "calendar": "wday",
    "sell_prices": "sell_price",
    "sales_train": "sales",
}


@dataclass(frozen=True)
class SchemaDrift:
    """Columns that differ between the actual and expected schemas. Falsy if there is no drift."""

    missing: tuple[str, ...]
    extra: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra or self.retyped)


def detect_schema_drift(actual: StructType, expected: StructType) -> SchemaDrift:
    """Compare column names and types, ignoring column order and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return SchemaDrift(
        missing=tuple(name for name in expected_types if name not in actual_types),
        extra=tuple(name for name in actual_types if name not in expected_types),
        retyped=tuple(
            name
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        ),
    )


def validate_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise `SchemaDriftError` on a mismatch, listing all missing, extra and retyped columns."""
    drift = detect_schema_drift(actual, expected)
    if drift:
        raise SchemaDriftError(
            f"Rows do not fit {table}: missing {list(drift.missing)}, "
            f"extra {list(drift.extra)}, retyped {list(drift.retyped)}."
        )
