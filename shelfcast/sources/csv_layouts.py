"""CSV file layouts and their validation rules, as Spark expressions.

Fields are comma-separated and never quoted or trimmed. Spark's built-in CSV parser is too lenient
for this load: it loses decimal precision, skips blank lines and does not report rejection reasons.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    size,
    split,
    when,
)

from shelfcast.schemas import SNAP_FLAGS

DAY_COLUMN_COUNT = 760

# For each kind of value: the regex it must match and the type it must cast to.
FORMATS = {
    "integer": (r"[+-]?[0-9]+", "int"),
    "price": (r"[+-]?[0-9]{1,6}(\.[0-9]{1,4})?", "decimal(10,4)"),
    "date": (r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
}


def _is_malformed(text: Column, kind: str) -> Column:
    pattern, data_type = FORMATS[kind]
    return ~text.rlike(rf"\A{pattern}\z") | text.try_cast(data_type).isNull()


@dataclass(frozen=True)
class Field:
    """A CSV column: free text of up to `max_length` characters, or a value of the given `kind`."""

    name: str
    stored_as: str = "string"
    kind: str | None = None
    max_length: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """A CSV schema: named fields, then `days` integer columns from `d_1` onward in wide files."""

    table: str
    file_pattern: str
    fields: tuple[Field, ...]
    days: int = 0

    @property
    def header(self) -> str:
        day_columns = [f"d_{day}" for day in range(1, self.days + 1)]
        return ",".join([field.name for field in self.fields] + day_columns)

    def validate(self, lines_df: DataFrame) -> DataFrame:
        """Add each line's split `fields` and first rejection `reason` (null for valid lines)."""
        fields = col("fields")
        raw_values = [
            (field, get(fields, index)) for index, field in enumerate(self.fields)
        ]
        rules = {
            "field_count": [size(fields) != len(self.fields) + self.days],
            "missing_value": [
                text == "" for field, text in raw_values if field.required
            ],
            "too_long": [
                F.length(text) > field.max_length
                for field, text in raw_values
                if field.max_length
            ],
            "bad_value": [
                _is_malformed(text, field.kind)
                for field, text in raw_values
                if field.kind
            ],
        }
        if self.days:
            days = self._day_fields()
            rules["missing_value"].append(array_contains(days, ""))
            rules["bad_value"].append(
                exists(days, lambda text: _is_malformed(text, "integer"))
            )
        reasons = [
            when(reduce(or_, checks), reason)
            for reason, checks in rules.items()
            if checks
        ]
        # Exploding a single-element array makes Spark split each line once, rather than once per
        # field reference when filtering on `reason`.
        split_df = lines_df.withColumn("fields", explode(array(split("line", ","))))
        return split_df.withColumn("reason", coalesce(*reasons))

    def typed_rows(self, validated_df: DataFrame) -> DataFrame:
        """Cast the valid lines to typed rows, unpivoting wide lines to one row per day."""
        valid_df = validated_df.where(col("reason").isNull())
        columns = [
            nullif(get("fields", index), lit(""))
            .try_cast(field.stored_as)
            .alias(field.name)
            for index, field in enumerate(self.fields)
        ]
        if not self.days:
            return valid_df.select(*columns)
        wide_df = valid_df.select(
            *columns, self._day_fields().try_cast("array<int>").alias("units")
        )
        return unpivot_days(wide_df, "units")

    def limits(self) -> dict[str, Column]:
        """Return the required-value and length checks for typed rows; each is true on violation."""
        rules = {}
        for field in self.fields:
            length = F.length(col(field.name).cast("string"))
            if field.required:
                rules[f"missing({field.name})"] = length.isNull() | (length == 0)
            if field.max_length:
                rules[f"too_long({field.name})"] = length > field.max_length
        return rules

    def _day_fields(self) -> Column:
        return F.slice("fields", len(self.fields) + 1, self.days)


def unpivot_days(wide_df: DataFrame, units_column: str) -> DataFrame:
    """Unpivot an array of daily units into rows of `d` and `sales`, including zeros."""
    long_df = wide_df.select("*", posexplode(units_column).alias("d", "sales")).drop(
        units_column
    )
    return long_df.withColumn("d", concat(lit("d_"), (col("d") + 1).cast("string")))


def _integer_field(name: str, stored_as: str = "int") -> Field:
    return Field(name, stored_as, kind="integer")


CALENDAR = Layout(
    "calendar",
    "calendar*",
    (
        Field("date", kind="date"),
        _integer_field("wm_yr_wk", "bigint"),
        Field("weekday", max_length=10),
        _integer_field("wday"),
        _integer_field("month"),
        _integer_field("year"),
        Field("d", max_length=10),
        Field("event_name_1", max_length=50, required=False),
        Field("event_type_1", max_length=20, required=False),
        Field("event_name_2", max_length=50, required=False),
        Field("event_type_2", max_length=20, required=False),
        *map(_integer_field, SNAP_FLAGS.values()),
    ),
)

PRICES = Layout(
    "sell_prices",
    "{prices,sell_prices}*",
    (
        Field("store_id", max_length=10),
        Field("item_id", max_length=20),
        _integer_field("wm_yr_wk", "bigint"),
        Field("sell_price", "decimal(10,4)", kind="price"),
    ),
)

SALES = Layout(
    "sales_train",
    "{sales,history}*",
    (
        Field("id", max_length=50),
        Field("item_id", max_length=20),
        Field("dept_id", max_length=20),
        Field("cat_id", max_length=20),
        Field("store_id", max_length=10),
        Field("state_id", max_length=5),
    ),
    days=DAY_COLUMN_COUNT,
)
