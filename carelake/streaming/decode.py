"""Decoding and stamping of admission messages (works on streaming and batch frames alike)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import utc_date
from carelake.presets import DECODED_COLUMNS, MESSAGE_SCHEMA

# Event-time text formats seen on the bus, both UTC: "yyyy-MM-dd HH:mm:ss" and "yyyy-MM-ddTHH:mm:ssZ".
# A "Z" is appended to the first before parsing so that both carry their zone explicitly.
EVENT_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ssX", "yyyy-MM-dd'T'HH:mm:ssX"]


# JSON types that a column of each type takes; a number with a fraction is a DECIMAL or DOUBLE.
JSON_TYPES = {"string": "^STRING$", "int": "^BIGINT$", "double": "^(BIGINT|DOUBLE|DECIMAL.*)$"}


def _field(name: str) -> Column:
    """One field of the parsed message ``data``, of whatever type."""
    return F.try_variant_get("data", f"$.{name}", "variant")


def _typed_field(name: str, kind: str) -> Column:
    """One field of the parsed message, NULL unless the message holds it in the type asked for."""
    return F.when(F.schema_of_variant(_field(name)).rlike(JSON_TYPES[kind]), F.try_variant_get("data", f"$.{name}", kind))


def _json_value(text: Column) -> Column:
    """The one JSON value that a text holds, NULL if it holds anything else.

    The parser ignores what follows a complete value. So the text goes into an array before its own hash: only if that
    comes second was the text read to its end as one value. The value is taken by an index that is NULL otherwise, as Spark
    would parse the text again for the branch of a condition.
    """
    own = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own.cast("string"), F.lit("]")))
    whole = F.try_variant_get(parsed, "$[1]", "long") == own
    return F.get(F.array(F.try_variant_get(parsed, "$[0]", "variant")), F.when(whole, 0))


def decode_messages(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Message bytes -> the seven admission fields plus ``ingestion_timestamp`` (the broker time).

    The value is read as UTF-8 JSON: a missing, null or wrongly typed field is NULL while the others
    survive; text that isn't one whole JSON value gives all seven NULL and the row is kept. Text
    fields take only JSON strings, kept as sent, age only an integer and cost only a number.
    """
    data = _json_value(F.col("msg_value").cast("string"))
    out = raw.select("msg_offset", data.alias("data"), F.col("broker_ts").alias("ingestion_timestamp"), *keep)
    fields = [_typed_field(f.name, f.dataType.simpleString()).alias(f.name) for f in MESSAGE_SCHEMA.fields]
    return out.select("msg_offset", *fields, "ingestion_timestamp", *keep)


def readable_messages(raw: DataFrame) -> DataFrame:
    """The messages whose bytes are UTF-8 text of exactly one JSON object."""
    text = F.col("msg_value").cast("string")
    return raw.filter(F.coalesce(F.schema_of_variant(F.when(F.is_valid_utf8(text), _json_value(text))), F.lit("")).startswith("OBJECT"))


def unusable_messages(raw: DataFrame) -> DataFrame:
    """The messages that can't be used as sent, bytes unchanged, each with the first ``reason`` that holds.

    ``empty``: no bytes or only white space; ``invalid``: not UTF-8 text of exactly one JSON object;
    ``wrong_type``: a field is there, but not of its type; ``no_patient``: no patient_id.
    """
    text = F.col("msg_value").cast("string")
    parsed = raw.withColumn("data", F.when(F.is_valid_utf8(text), _json_value(text)))
    wrong = F.lit(False)
    for f in MESSAGE_SCHEMA.fields:
        sent = F.coalesce(F.schema_of_variant(_field(f.name)), F.lit("VOID")) != "VOID"
        wrong = wrong | (sent & _typed_field(f.name, f.dataType.simpleString()).isNull())
    reason = (F.when(text.isNull() | text.rlike(r"^\s*$"), "empty")
              .when(~F.coalesce(F.schema_of_variant("data"), F.lit("")).startswith("OBJECT"), "invalid")
              .when(wrong, "wrong_type").when(_typed_field("patient_id", "string").isNull(), "no_patient"))
    return parsed.withColumn("reason", reason).filter("reason IS NOT NULL").select(
        "msg_offset", "msg_partition", "reason", "msg_value", F.col("broker_ts").alias("ingestion_timestamp"))


def stamp_stream(decoded: DataFrame, source_system: str | Column = "topic") -> DataFrame:
    """Stream Bronze audit columns: ``source_system`` (the topic by default) and the UTC ``ingestion_date``."""
    system = F.col(source_system) if isinstance(source_system, str) else source_system
    out = decoded.withColumn("source_system", system.cast("string"))
    out = out.withColumn("ingestion_date", utc_date("ingestion_timestamp"))
    return out.select(*DECODED_COLUMNS, "source_system", "ingestion_date")


def event_time(column: str = "timestamp") -> Column:
    """Event time parsed from the message text (either bus format, UTC); NULL when empty or unparseable.

    The zone is part of the parsed text, so the result does not depend on the session time zone.
    """
    text = F.trim(F.col(column))
    parsed = [F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_FORMATS[0])),
              F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMATS[1]))]
    return F.when(text != "", F.coalesce(*parsed))
