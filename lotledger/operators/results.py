"""Encoding, decoding, normalization and validation of the billing results sent to boards.

All transformations are row-wise, so they support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import (
    MEASURE_COLUMNS,
    SLOT_KEY,
    UTC_OFFSET,
    Action,
    EventType,
    Op,
)
from lotledger.functions.clock import (
    iso_text,
    valid_epoch_or_null,
    result_text_time,
    result_wall_clock,
)
from lotledger.functions.payloads import (
    prevent_inlining,
    to_flat_json_object,
    with_parsed_body,
)
from lotledger.functions.plates import clean_plate
from lotledger.functions.pricing import is_finite

# Result payload fields and their types, in serialization order.
WIRE_FIELDS = {
    "timestamp": "string",
    "timestamp_unix": "long",
    "license_plate": "string",
    "location": "string",
    "status": "string",
    "action": "string",
    "parked_duration_minutes": "double",
    "parked_blocks": "int",
    "total_cost": "long",
    "event_type": "string",
}
_PASSTHROUGH_FIELDS = [name for name in WIRE_FIELDS if name != "timestamp"]

# Strings that appear when a producer serializes a missing value as text.
_NULL_STRINGS = ("None", "nan", "NaN")

CHANGELOG_SCHEMA = """
    seq long, site_id long, event_unix long, license_plate string, location string,
    status string, action string,
    parked_duration_minutes double, parked_blocks int, total_cost long, event_type string
"""
CHANGELOG_COLUMNS = (
    "seq",
    "site_id",
    "event_unix",
    "license_plate",
    "location",
    "status",
    "action",
    *MEASURE_COLUMNS,
    "event_type",
)
CHANGE_COLUMNS = (
    "seq",
    *SLOT_KEY,
    "license_plate",
    "event_unix",
    "action",
    "op",
    *MEASURE_COLUMNS,
)
VALID_RESULT_SCHEMA = """
    seq long, site_id long, location string, license_plate string, event_unix long,
    action string, op string, parked_duration_minutes double, parked_blocks int, total_cost long,
    is_tick boolean, received_at timestamp_ltz
"""


def is_tick() -> Column:
    """Return whether a result is a timer tick. Ticks sort after other events in the same second."""
    return F.col("event_type").eqNullSafe(EventType.TIMER)


def encode_results(
    changelog: DataFrame, utc_offset: int = UTC_OFFSET, kept: Sequence[str] = ()
) -> DataFrame:
    """Encode changelog rows as JSON messages keyed by plate, passing through `kept` columns."""
    event_unix = F.col("event_unix")
    timestamped = changelog.withColumns(
        {"timestamp": iso_text(event_unix, utc_offset), "timestamp_unix": event_unix}
    )
    return timestamped.select(
        "seq",
        "site_id",
        F.col("license_plate").alias("message_key"),
        F.col("timestamp").alias("timestamp_iso"),
        to_flat_json_object(timestamped.select(*WIRE_FIELDS).schema).alias("payload"),
        F.struct(event_unix, is_tick(), "seq").alias("send_order"),
        *kept,
    )


def decode_results(messages: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Parse result payloads, dropping malformed ones and defaulting missing or mistyped fields."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in WIRE_FIELDS.items())
    return (
        with_parsed_body(messages, schema)
        .where(F.isnotnull("body"))
        .select(
            "seq",
            "site_id",
            "received_at",
            *(f"body.{name}" for name in WIRE_FIELDS),
            *kept,
        )
        .withColumnRenamed("timestamp", "timestamp_text")
        .fillna({"event_type": EventType.VEHICLE})
        .fillna("")
        .withColumns(_sanitize_measures())
    )


def decode_changelog(messages: DataFrame) -> DataFrame:
    """Reconstruct the changelog from messages produced by `encode_results`."""
    decoded = decode_results(messages).withColumnRenamed("timestamp_unix", "event_unix")
    return decoded.select(*CHANGELOG_COLUMNS)


def with_result_time(results: DataFrame, utc_offset: int = UTC_OFFSET) -> DataFrame:
    """Add `event_unix` and its `time_source`: the epoch, else the text, else the arrival time."""
    text = F.col("timestamp_text")
    from_epoch = valid_epoch_or_null(F.col("timestamp_unix"))
    from_text = valid_epoch_or_null(F.col("text_unix"))
    source = F.when(from_epoch.isNotNull(), "epoch").when(from_text.isNotNull(), "text")
    return results.withColumn(
        "text_unix", result_text_time(text, utc_offset)
    ).withColumns(
        {
            "wall_clock": result_wall_clock(text),
            "event_unix": _resolve_result_time(F.col("text_unix")),
            "time_source": source.otherwise("arrival"),
        }
    )


def normalize_results(results: DataFrame, utc_offset: int = UTC_OFFSET) -> DataFrame:
    """Conform results to a fixed schema, filling missing strings with "" and numbers with 0.

    Input columns may be missing or have a different type. Only `result_time` can be null.
    """

    def cast_or_null(name: str, dtype: str) -> Column:
        return (F.col(name) if name in results.columns else F.lit(None)).try_cast(dtype)

    def cast_or_default(name: str, dtype: str) -> Column:
        value = cast_or_null(name, dtype)
        if dtype == "string":
            return F.when(~value.isin(*_NULL_STRINGS), value).otherwise("")
        return F.zeroifnull(F.nanvl(value, F.lit(0.0)) if dtype == "double" else value)

    text_unix = result_text_time(cast_or_null("timestamp_text", "string"), utc_offset)
    return results.select(
        "seq",
        "site_id",
        F.timestamp_seconds(text_unix).alias("result_time"),
        *(
            cast_or_default(name, WIRE_FIELDS[name]).alias(name)
            for name in _PASSTHROUGH_FIELDS
        ),
    )


def get_valid_results(
    results: DataFrame, utc_offset: int = UTC_OFFSET, kept: Sequence[str] = ()
) -> DataFrame:
    """Return results that have a plate and a slot, with cleaned plates and resolved event times.

    `op` is the operation to apply to the slot, or null for results that boards only count.
    Any `kept` columns are passed through.
    """
    action = F.col("action")
    event_type = F.col("event_type")
    op = (
        F.when(~event_type.isin(EventType.VEHICLE, EventType.TIMER), None)
        .when(action == Action.ENTERED, Op.ENTER)
        .when(action.isin(Action.PARKED, Action.UPDATED, Action.TICK), Op.UPSERT)
        .when(action == Action.EXITING, Op.DELETE)
    )
    derived_cols = {
        "event_unix": _resolve_result_time(
            result_text_time(F.col("timestamp_text"), utc_offset)
        ),
        "op": op,
        "is_tick": is_tick(),
        **_sanitize_measures(),
    }
    return (
        results.withColumn(
            "license_plate", prevent_inlining(clean_plate(F.col("license_plate")))
        )
        .where((F.col("location") != "") & (F.col("license_plate") != ""))
        .withColumns(derived_cols)
        .select(*CHANGE_COLUMNS, "is_tick", "received_at", *kept)
    )


def get_slot_changes(valid_results: DataFrame) -> DataFrame:
    """Filter valid results to those that change a slot."""
    return valid_results.where(F.isnotnull("op"))


def _resolve_result_time(text_unix: Column) -> Column:
    from_epoch = valid_epoch_or_null(F.col("timestamp_unix"))
    return F.coalesce(
        from_epoch, valid_epoch_or_null(text_unix), F.unix_seconds("received_at")
    )


def _sanitize_measures() -> dict[str, Column]:
    minutes = F.col("parked_duration_minutes")
    return {
        "parked_duration_minutes": F.when(is_finite(minutes), minutes).otherwise(0.0),
        "parked_blocks": F.zeroifnull("parked_blocks"),
        "total_cost": F.zeroifnull("total_cost"),
    }
