"""Handle schema drift when ingesting JSON feeds that have no declared schema.

Each top-level key becomes a VARIANT column, which preserves every value's source type. A new key adds a
column, and a type change needs no rewrite. On read, each column is cast to the widest type observed for it.
Values that VARIANT cannot represent are stored as strings, and every row keeps its source line in ``_raw_line``.
"""

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from opsgauge.functions.columns import with_column_computed_once, quoted
from opsgauge.sources.files import BATCH_DATE, Deliveries
from opsgauge.sources.lines import JSON_NUMBER, JSON_STRING_BODY, is_json_object
from opsgauge.sources.tables import Table

RAW_LINE = "_raw_line"

# Column mapping each JSON key to the type of its value in the source line.
_KINDS = "_kinds"
_KEY = "json_key"
_LONG_INTEGER = "integer of over 38 digits"
_SPARK_TYPE_BY_KIND = {
    "integer": "decimal(38,0)",
    "decimal": "double",
    "boolean": "boolean",
    "text": "string",
}


def land_with_schema_evolution(
    deliveries: Deliveries, table: Table, ingested_at: datetime
) -> None:
    """Discover the deliveries' keys and ingest their valid JSON objects, overwriting matching date partitions."""
    lines_df = (
        deliveries.lines(ingested_at)
        .filter(is_json_object("line"))
        .withColumnRenamed("line", RAW_LINE)
    )
    keys = sorted(
        row[0]
        for row in lines_df.select(F.explode(F.json_object_keys(RAW_LINE)))
        .distinct()
        .collect()
    )
    existing_schema = table.read().schema if table.exists() else StructType()
    key_schema = _build_key_schema(
        keys, existing_schema, reserved=[*lines_df.columns, _KINDS, "write_id"]
    )

    string_schema = StructType([StructField(key, StringType()) for key in keys])
    positional_schema = StructType(
        [StructField(f"key_{i}", StringType()) for i in range(len(keys))]
    )
    parsed_df = with_column_computed_once(
        lines_df, "_texts", F.from_json(RAW_LINE, string_schema).cast(positional_schema)
    )
    parsed_df = with_column_computed_once(
        parsed_df,
        "_shapes",
        F.from_json(_mask_json_values(), string_schema).cast(positional_schema),
    )
    parsed_df = with_column_computed_once(
        parsed_df,
        _KINDS,
        F.transform(F.array("_shapes.*").cast("array<string>"), _infer_kind),
    )
    parsed_df = with_column_computed_once(
        parsed_df,
        "_values",
        F.zip_with(F.array("_texts.*").cast("array<string>"), _KINDS, _to_variant),
    )

    kinds = F.map_from_arrays(F.lit(keys).cast("array<string>"), _KINDS)
    kinds = F.map_filter(kinds, lambda _, kind: kind.isNotNull()).alias(_KINDS)
    value_columns = [
        F.expr(f"_values[{i}]").alias(f.name, metadata=f.metadata)
        for i, f in enumerate(key_schema)
    ]
    table.replace_days(
        parsed_df.select(*value_columns, kinds, *lines_df.columns),
        BATCH_DATE,
        deliveries.days,
    )


def has_evolving_schema(table: Table) -> bool:
    return _KINDS in table.read(days=()).columns


def field_profile(bronze_df: DataFrame) -> DataFrame:
    """Return the widest type, first batch date, and non-null and null counts for each key that ever had a value."""
    return _build_profile(bronze_df).drop("has_long_integers")


def read_widened(table: Table) -> DataFrame:
    """Read the table, casting each scalar column to its widest type. Arrays and objects stay VARIANT."""
    bronze_df = table.read()
    type_by_key = {
        f.field: "string" if f.has_long_integers else _SPARK_TYPE_BY_KIND.get(f.kind)
        for f in _build_profile(bronze_df).collect()
    }
    type_by_column = {
        f.name: type_by_key.get(f.metadata[_KEY])
        for f in _key_columns(bronze_df.schema)
    }
    widened_columns = {
        name: F.col(quoted(name)).cast(data_type)
        for name, data_type in type_by_column.items()
        if data_type
    }
    return bronze_df.drop(_KINDS).withColumns(widened_columns)


def _build_profile(bronze_df: DataFrame) -> DataFrame:
    is_long_integer = F.col("kind") == _LONG_INTEGER
    observed_kinds = F.sort_array(
        F.collect_set(F.when(is_long_integer, "integer").otherwise(F.col("kind")))
    )
    is_mixed_numeric = observed_kinds == F.lit(["decimal", "integer"])
    fields = bronze_df.select(
        BATCH_DATE, F.explode(_KINDS).alias("field", "kind")
    ).groupBy("field")
    fields = fields.agg(
        F.when(F.size(observed_kinds) == 1, F.get(observed_kinds, 0))
        .when(is_mixed_numeric, "decimal")
        .otherwise("text")
        .alias("kind"),
        F.min(BATCH_DATE).alias("first_batch"),
        F.count("*").alias("filled_rows"),
        F.bool_or(is_long_integer).alias("has_long_integers"),
    )
    return fields.withColumn(
        "null_rows", bronze_df.agg(F.count("*")).scalar() - F.col("filled_rows")
    )


def _key_columns(schema: StructType) -> list[StructField]:
    return [f for f in schema if _KEY in f.metadata]


def _build_key_schema(
    keys: Sequence[str], existing_schema: StructType, reserved: Sequence[str]
) -> StructType:
    """Build one column per JSON key. Unlike JSON, Spark is case-insensitive, so colliding names get a hash suffix."""
    column_by_key = {f.metadata[_KEY]: f.name for f in _key_columns(existing_schema)}
    used_names = {name.lower() for name in ("", *existing_schema.names, *reserved)}
    for key in keys:
        if key not in column_by_key:
            has_collision = key.lower() in used_names
            column_by_key[key] = (
                f"{key}_{hashlib.sha256(key.encode()).hexdigest()[:8]}"
                if has_collision
                else key
            )
            used_names.add(column_by_key[key].lower())
    return StructType(
        [
            StructField(column_by_key[key], VariantType(), metadata={_KEY: key})
            for key in keys
        ]
    )


def _mask_json_values() -> Column:
    """Blank out string values and quote numbers in the raw line, so parsing preserves the original number format."""
    masked_line = F.regexp_replace(
        RAW_LINE, rf'"(?:({JSON_STRING_BODY})"(?=\s*+:)|{JSON_STRING_BODY}")', '"$1"'
    )
    return F.regexp_replace(
        masked_line,
        rf'\G((?:[^"\d-]++|"{JSON_STRING_BODY}")*+)({JSON_NUMBER})',
        '$1"$2"',
    )


def _infer_kind(shape: Column) -> Column:
    return (
        F.when(shape == "", "text")
        .when(shape.startswith("{"), "object")
        .when(shape.startswith("["), "array")
        .when(shape.isin("true", "false"), "boolean")
        .when(shape.rlike("[.eE]"), "decimal")
        .when(shape.rlike(r"\d{39}"), _LONG_INTEGER)
        .when(shape.isNotNull(), "integer")
    )


def _to_variant(text: Column, kind: Column) -> Column:
    return F.coalesce(
        F.when(~kind.isin("text", _LONG_INTEGER), F.try_parse_json(text)),
        text.cast("variant"),
    )
