"""Parse a ``line`` column of JSON or log text into typed columns, tolerating malformed input."""

import re
import secrets
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from opsgauge.functions.columns import (
    ColumnOrName,
    with_column_computed_once,
    is_blank_line,
    let,
    quoted,
)
from opsgauge.functions.numbers import parse_decimal
from opsgauge.sources.feeds import Feed, Format

MALFORMED_LINE = "_malformed_line"

JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Matches the contents of a JSON string, excluding the enclosing quotes.
JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}
# Randomized so that it does not collide with a key in the input.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
# Matches what Spark puts in a string field when it re-serializes an object, array or number.
_RENDERED_VALUE = r'\n(?:[\[{]|(?:0|"-?Infinity"|-?\d++\.\d++(?:E-?\d++)?)\n)'


def parse_feed_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines into records, preserving all columns other than ``line``."""
    if feed.format is not Format.SYSLOG:
        return parse_json_lines(
            lines_df, StructType.fromDDL(feed.schema), feed.file_keys
        )
    matched_df = with_column_computed_once(
        lines_df, "_record", parse_feed_record(feed)
    ).filter(F.isnotnull("_record"))
    return matched_df.select("_record.*", *_other_columns(lines_df))


def parse_feed_record(feed: Feed) -> Column:
    """Parse ``line`` into a struct of the feed's fields, returning null if parsing fails."""
    schema = StructType.fromDDL(feed.schema)
    if feed.format is Format.SYSLOG:
        return parse_log_record(
            feed.pattern, schema, F.lit("SYSLOG").alias("data_source")
        )
    return parse_json_record(schema, feed.file_keys)


def parse_log_record(pattern: str, schema: StructType, *constants: Column) -> Column:
    """Parse a matching ``line`` into a struct with one field per capture group and the line as ``raw_log``.

    The regex runs once per line: a match is replaced with its newline-delimited groups, which are then split.
    """

    def build_record(parts: Column) -> Column:
        fields = [
            _cast_text(parts[i], f.dataType).alias(f.name)
            for i, f in enumerate(schema, start=1)
        ]
        return F.when(
            F.size(parts) == len(schema) + 1,
            F.struct(*fields, F.col("line").alias("raw_log"), *constants),
        )

    replacement = "".join(f"\n${i}" for i in range(1, len(schema) + 1))
    return let(
        F.split(
            F.regexp_replace("line", rf"^(?s:.*?)(?:{pattern})(?s:.*)", replacement),
            "\n",
        ),
        build_record,
    )


def parse_json_lines(
    lines_df: DataFrame, schema: StructType, file_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse non-blank lines into rows. Lines that are not JSON objects get null fields and set ``_malformed_line``."""
    parsed_df = with_column_computed_once(
        lines_df.filter(~is_blank_line("line")),
        "_record",
        parse_json_record(schema, file_keys or {}),
    )
    malformed_line = F.when(F.isnull("_record"), F.col("line")).alias(MALFORMED_LINE)
    return parsed_df.select("_record.*", malformed_line, *_other_columns(lines_df))


def parse_json_record(schema: StructType, file_keys: Mapping[str, str]) -> Column:
    """Parse ``line`` into a struct, returning null if it is not a JSON object.

    Unknown keys are ignored, and duplicate keys use the last value. String fields keep numbers and booleans
    verbatim; any other type mismatch nulls only the affected field.
    """
    file_schema = _with_file_keys(schema, file_keys)
    field_paths = list(_field_paths(file_schema))

    # Most lines need only one parse. Repair and reparse only those with a string value that Spark may have coerced.
    # Real strings such as version "17.4" can look coerced, so also require an unquoted value under a string key.
    def reparse_if_coerced(record: Column) -> Column:
        string_values = [
            _get_nested_field(record, path)
            for path, data_type in field_paths
            if data_type == StringType()
        ]
        looks_coerced = F.concat_ws("\n", F.lit(""), *string_values, F.lit("")).rlike(
            _RENDERED_VALUE
        )
        has_unquoted_value = F.col("line").rlike(
            _string_key_pattern(field_paths) + r"[-\d\[{]"
        )
        repaired = _first_value(
            _parse_envelope(_reset_keys(_repair_text_values(field_paths)), file_schema)
        )
        return F.when(looks_coerced & has_unquoted_value, repaired).otherwise(record)

    return let(parse_json_object("line", file_schema), reparse_if_coerced).cast(schema)


def parse_json_object(line: ColumnOrName, schema: StructType) -> Column:
    """Parse the line with a non-empty schema, returning null unless it is exactly one valid JSON object.

    Spark treats a syntax error inside a field as a type mismatch, and keeps a duplicate key's earlier value if the
    later one is mistyped. Lines flagged as corrupt are therefore validated with an empty schema and then reparsed.
    """

    def unwrap_envelope(envelope: Column) -> Column:
        reparsed = F.when(
            is_json_object(line),
            _first_value(_parse_envelope(_reset_keys(line), schema)),
        )
        value = F.when(
            envelope["complaint"].isNull(), _first_value(envelope)
        ).otherwise(reparsed)
        return F.when(_has_single_object(envelope), value)

    return let(_parse_envelope(line, schema), unwrap_envelope)


def is_json_object(line: ColumnOrName) -> Column:
    """Check whether the line is exactly one valid JSON object."""
    return F.coalesce(
        let(_parse_envelope(line, StructType()), _has_single_object), F.lit(False)
    )


def _parse_envelope(line: ColumnOrName, schema: StructType) -> Column:
    """Parse the line inside an array that ends with a sentinel, since Spark otherwise stops after the first value."""
    wrapped = F.concat(
        F.lit('{"values":['), line, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    element_schema = StructType([*schema, StructField(_END_SENTINEL, BooleanType())])
    return F.from_json(
        wrapped,
        f"values array<struct<{element_schema.toDDL()}>>, complaint string",
        _STRICT_JSON,
    )


def _has_single_object(envelope: Column) -> Column:
    values = envelope["values"]
    return (
        (F.size(values) == 2)
        & F.get(values, 0).isNotNull()
        & F.get(values, 1)[_END_SENTINEL]
    )


def _first_value(envelope: Column) -> Column:
    return let(
        F.get(envelope["values"], 0), lambda value: value.dropFields(_END_SENTINEL)
    )


def _reset_keys(line: ColumnOrName) -> Column:
    """Insert a null entry before each key in a valid JSON line to clear any earlier value for that key."""
    key_pattern = rf'"{JSON_STRING_BODY}"\s*+:'
    return F.regexp_replace(
        line,
        rf'\G((?:[^"]++|(?!{key_pattern})"{JSON_STRING_BODY}")*+)({key_pattern})',
        "$1$2null,$2",
    )


def _get_nested_field(record: Column, path: tuple[str, ...]) -> Column:
    return _get_nested_field(record[path[0]], path[1:]) if path else record


def _other_columns(lines_df: DataFrame) -> list[str]:
    return [quoted(name) for name in lines_df.columns if name != "line"]


def _cast_text(text: Column, data_type: DataType) -> Column:
    return (
        parse_decimal(text) if data_type == DoubleType() else text.try_cast(data_type)
    )


def _field_paths(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for f in schema:
        yield (*parent_path, f.name), f.dataType
        if isinstance(f.dataType, StructType):
            yield from _field_paths(f.dataType, (*parent_path, f.name))


def _with_file_keys(
    schema: StructType, file_keys: Mapping[str, str], prefix: str = ""
) -> StructType:
    """Rename schema fields to the keys used in the source file. Nested fields are addressed as ``outer.inner``."""
    file_schema = StructType()
    for f in schema:
        path = prefix + f.name
        is_struct = isinstance(f.dataType, StructType)
        data_type = (
            _with_file_keys(f.dataType, file_keys, f"{path}.")
            if is_struct
            else f.dataType
        )
        file_schema.add(file_keys.get(path, f.name), data_type)
    return file_schema


def _string_key_pattern(field_paths: list[tuple[tuple[str, ...], DataType]]) -> str:
    """Build a regex with one capture group matching a string field's key, up to the start of its value."""
    string_keys = {
        path[-1] for path, data_type in field_paths if data_type == StringType()
    }
    non_string_keys = {
        path[-1] for path, data_type in field_paths if data_type != StringType()
    }
    return (
        '("(?:'
        + "|".join(map(re.escape, sorted(string_keys - non_string_keys)))
        + r')"\s*:\s*)'
    )


def _repair_text_values(field_paths: list[tuple[tuple[str, ...], DataType]]) -> Column:
    """Repair the line's string fields by quoting numbers and moving objects and arrays to an ignored key."""
    key_pattern = _string_key_pattern(field_paths)
    numbers_quoted = F.regexp_replace("line", f"{key_pattern}({JSON_NUMBER})", '$1"$2"')
    return F.regexp_replace(numbers_quoted, key_pattern + r"(?=[\[{])", '$1null,"":')
