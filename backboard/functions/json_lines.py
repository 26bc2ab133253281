"""Strict JSON Lines parsing with Spark's built-in parser.

Plain ``from_json`` cannot distinguish a malformed line from an object with missing keys, and it
ignores trailing content after the first value. This module parses each line as the first element
of a two-element array. The second element is a sentinel with a random key, and is reached only if
the line is exactly one JSON value, so a single parse both applies the schema and validates the line.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from backboard.schemas import BOOLEAN, DOUBLE, STRING, schema

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_trouble"}
_SENTINEL_FIELD = f"_end_{uuid.uuid4().hex}"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

# Spellings that Spark parses as infinity, in addition to Infinity and -Infinity.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")


def _parse_with_sentinel(line: Column, data_type: StructType | MapType) -> Column:
    wrapped_json = F.concat(
        F.lit('{"_values":['), line, F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}')
    )
    return F.from_json(
        wrapped_json,
        schema(_values=ArrayType(data_type), _trouble=STRING),
        _JSON_OPTIONS,
    )


def _is_single_object(envelope: Column) -> Column:
    values = envelope["_values"]
    return (
        (F.size(values) == 2)
        & F.get(values, 0).isNotNull()
        & F.get(values, 1)[_SENTINEL_FIELD].isNotNull()
    )


def _has_unquoted_token(line: Column, token_pattern: str) -> Column:
    """Check for a NaN or infinity token outside string literals. A substring check lets most lines skip the regex."""
    is_candidate = (
        line.contains("NaN") | line.contains("INF") | line.contains("Infinity")
    )
    return is_candidate & F.regexp_replace(line, _JSON_STRING_PATTERN, "").rlike(
        token_pattern
    )


def _nullify_nonstandard_infinities(
    parsed: Column, line: Column, struct_type: StructType
) -> Column:
    cleaned = parsed
    for name in (field.name for field in struct_type if field.dataType == DOUBLE):
        is_nonstandard = (F.abs(parsed[name]) == float("inf")) & F.get_json_object(
            line, f"$.{name}"
        ).isin(*_NONSTANDARD_INFINITIES)
        cleaned = cleaned.withField(
            name, F.when(is_nonstandard, None).otherwise(parsed[name])
        )
    return cleaned


def with_json_object(
    df: DataFrame,
    output_col: str,
    line: Column,
    data_type: StructType | MapType,
    bare_non_finite: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the line parsed as ``data_type``, or null if it is not a single valid JSON object.

    In a struct, a numeric field with a type mismatch becomes null and the other fields are
    preserved. Double fields accept ``"NaN"``, ``"Infinity"`` and ``"-Infinity"``. Unquoted, these
    are invalid JSON and the line is treated as malformed unless ``bare_non_finite`` is set.
    """
    envelope = F.col("_frame")
    is_valid = _is_single_object(envelope) & ~_has_unquoted_token(
        line, r"INF|\+Infinity" if bare_non_finite else "NaN|INF|Infinity"
    )
    parsed = F.get(envelope["_values"], 0)
    if isinstance(data_type, StructType):
        parsed = _nullify_nonstandard_infinities(parsed, line, data_type)
        data_type = schema(data_type, **{_SENTINEL_FIELD: BOOLEAN})
        # Type mismatches and malformed strings both mark the record as corrupt. Reparse these
        # few lines with a sentinel-only schema to distinguish the two.
        reparsed = _parse_with_sentinel(line, schema(**{_SENTINEL_FIELD: BOOLEAN}))
        is_valid &= F.when(envelope["_trouble"].isNull(), True).otherwise(
            reparsed["_values"].isNotNull()
        )
    # The generator blocks predicate pushdown, so downstream filters cannot duplicate the parsing.
    return (
        df.withColumn("_frame", _parse_with_sentinel(line, data_type))
        .withColumn(output_col, F.explode(F.array(F.when(is_valid, parsed))))
        .drop("_frame")
    )


def with_json_value_types(df: DataFrame, output_col: str, line: Column) -> DataFrame:
    """Add ``output_col`` with each top-level ``key`` and its JSON type (``kind``) in order, or null if not a JSON object.

    Values are read as raw strings, so nested content is ignored. To distinguish ``"1"`` from ``1``, every
    string literal is first prefixed with ``s``; a value's first character then identifies its type.
    """
    json_types = {
        "n": "null",
        "t": "boolean",
        "f": "boolean",
        "s": "string",
        "[": "array",
        "{": "object",
    }
    type_by_first_char = F.create_map(
        *(F.lit(text) for pair in json_types.items() for text in pair)
    )

    def describe_entry(entry: Column) -> Column:
        json_type = F.try_element_at(
            type_by_first_char,
            F.substring(F.coalesce(entry["value"], F.lit("null")), 1, 1),
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("key"),
            F.coalesce(json_type, F.lit("number")).alias("kind"),
        )

    prefixed_df = df.withColumn(
        "_prefixed", F.regexp_replace(line, _JSON_STRING_PATTERN, '"s$1')
    )
    parsed_df = with_json_object(
        prefixed_df, output_col, F.col("_prefixed"), MapType(STRING, STRING)
    )
    return parsed_df.withColumn(
        output_col, F.transform(F.map_entries(output_col), describe_entry)
    ).drop("_prefixed")
