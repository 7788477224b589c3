"""Strict parsing and compact serialization of JSON payloads."""

import operator
import re
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lotledger.functions.pricing import is_finite

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized, because a sender who knew the sentinel could make malformed JSON pass validation.
_END_SENTINEL = f"_end_{secrets.token_hex(8)}"

# In well-formed JSON, captures the text before the next number outside a string, and that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9.eE+-]++)'

# "Plain" JSON values need no decoding and fit their data type: no escapes, commas or nulls.
_PLAIN_CHARACTERS = "".join(
    chr(code) for code in range(32, 127) if chr(code) not in '",\\'
)
_PLAIN_VALUE_PATTERNS = {
    "string": f'"[{re.escape(_PLAIN_CHARACTERS)}]*+"',
    "int": r"-?+(?:0|[1-9][0-9]{0,8}+)",
    "bigint": r"-?+(?:0|[1-9][0-9]{0,17}+)",
    "double": r"-?+(?:0|[1-9][0-9]{0,17}+)\.[0-9]{1,20}+",
}


def with_parsed_body(messages: DataFrame, schema_ddl: str = "") -> DataFrame:
    """Parse `payload` into a `body` struct, which is null unless it is one well-formed JSON object.

    `schema_ddl` lists the fields, e.g. `a string, b long`. A type mismatch nulls only that field,
    except that string fields return other values as JSON text, preserving numbers as sent.

    `from_json` cannot distinguish `{}` from malformed JSON and ignores trailing content. Parsing
    the payload as the first element of an array, with a sentinel as the second, detects both.
    It is also slow, so payloads with exactly these fields, in order and with plain values, take a
    fast path that splits on commas.
    """
    item_ddl = ", ".join(filter(None, [schema_ddl, f"{_END_SENTINEL} boolean"]))
    wrapped_payload = F.concat(
        F.lit('{"items":['), "payload", F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped_payload, f"items array<struct<{item_ddl}>>", _STRICT_JSON_OPTIONS
    )
    items = F.col("_parsed.items")
    is_well_formed = (F.size(items) == 2) & F.get(items, 1)[_END_SENTINEL]
    fields = StructType.fromDDL(item_ddl).fields[:-1]
    is_plain = F.col("_is_plain")
    decoded = (
        messages.withColumn("_is_plain", _is_plain_payload(fields))
        .withColumn("_parsed", prevent_inlining(F.when(~is_plain, parsed)))
        .withColumn(
            "_members", prevent_inlining(F.when(is_plain, F.split("payload", ",")))
        )
        .withColumn(
            "body",
            F.when(is_plain, _parse_plain_payload(fields)).when(
                is_well_formed, F.get(items, 0)
            ),
        )
        .drop("_parsed", "_members")
    )
    string_fields = [field.name for field in fields if field.dataType == StringType()]
    return (
        _restore_numeric_text(decoded, string_fields) if string_fields else decoded
    ).drop("_is_plain")


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator so that Spark does not inline it into filters."""
    return F.explode(F.array(value))


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object, preserving field order and nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def to_flat_json_object(schema: StructType) -> Column:
    """Serialize like `to_json_object`, but concatenate plain values because `to_json` is slow."""
    fallback = to_json_object(*schema.names)
    if not _get_plain_value_patterns(schema.fields):
        return fallback
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    checks = [
        is_finite(F.col(field.name))
        for field in schema
        if field.dataType == DoubleType()
    ]
    checks.append(
        F.concat(*string_fields).rlike(rf"\A[{re.escape(_PLAIN_CHARACTERS)}]*+\z")
    )
    parts, prefix = [], "{"
    for name in schema.names:
        quote = '"' if name in string_fields else ""
        parts += [F.lit(f'{prefix}"{name}":{quote}'), F.col(name).cast("string")]
        prefix = f"{quote},"
    concatenated = F.concat(*parts, F.lit(f"{quote}}}"))
    return F.coalesce(F.when(reduce(operator.and_, checks), concatenated), fallback)


def _get_plain_value_patterns(fields: list[StructField]) -> dict[str, str]:
    """Map field names to plain-value regexes, or return an empty dict if any field is unsupported."""
    patterns = {
        field.name: _PLAIN_VALUE_PATTERNS.get(field.dataType.simpleString())
        for field in fields
    }
    return (
        patterns
        if all(pattern and name.isidentifier() for name, pattern in patterns.items())
        else {}
    )


def _is_plain_payload(fields: list[StructField]) -> Column:
    """Return whether `payload` is an object with exactly these fields, in order, and plain values."""
    patterns = _get_plain_value_patterns(fields)
    if not patterns:
        return F.lit(False)
    members_pattern = ", ?+".join(
        f'"{name}": ?+{pattern}' for name, pattern in patterns.items()
    )
    return F.col("payload").rlike(rf"\A\{{{members_pattern}\}}\z")


def _parse_plain_payload(fields: list[StructField]) -> Column:
    """Parse a plain payload into a struct from its comma-separated `_members`."""

    def parse_field(index: int, field: StructField) -> Column:
        member = F.get("_members", index)
        if field.dataType.simpleString() not in _PLAIN_VALUE_PATTERNS:
            return F.lit(None).cast(field.dataType)
        if field.dataType == StringType():
            return F.substring_index(F.substring_index(member, '"', -2), '"', 1)
        return F.substring_index(F.substring_index(member, ":", -1), "}", 1).cast(
            field.dataType
        )

    values = (
        parse_field(index, field).alias(field.name)
        for index, field in enumerate(fields)
    )
    return F.struct(*values, F.lit(None).cast("boolean").alias(_END_SENTINEL))


def _restore_numeric_text(decoded: DataFrame, string_fields: list[str]) -> DataFrame:
    """Restore numbers that Spark reformatted in string fields by reparsing with numbers quoted."""
    body = restored = F.col("body")
    for name in string_fields:
        is_number = body[name].rlike(r'^([0-9.E-]+|"-?Infinity")\z')
        original_text = F.get_json_object("_quoted", f"$.{name}")
        restored = restored.withField(
            name, F.when(is_number, original_text).otherwise(body[name])
        )
    needs_reparse = reduce(
        operator.or_, (_may_be_reformatted_number(body[name]) for name in string_fields)
    )
    quoted_payload = F.regexp_replace("payload", _NEXT_NUMBER_PATTERN, '$1"$2"')
    return (
        decoded.withColumn(
            "_quoted", F.when(~F.col("_is_plain") & needs_reparse, quoted_payload)
        )
        .withColumn(
            "body",
            prevent_inlining(F.when(F.isnull("_quoted"), body).otherwise(restored)),
        )
        .drop("_quoted")
    )


def _may_be_reformatted_number(text: Column) -> Column:
    """Cheaply check whether a string could be Spark's rendering of a fraction, an overflow or -0."""
    is_fraction = text.contains(".") & ~text.contains(":")
    return is_fraction | text.isin('"Infinity"', '"-Infinity"', "0")
