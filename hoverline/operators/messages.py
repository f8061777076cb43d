"""Telemetry messages: decoding topic records and encoding new ones.

A message is a UTF-8 JSON object with six numeric fields. Decoding is lenient
per field (a quoted or wrongly typed value becomes null while the rest of the
message survives) but strict per record: a value that is not one complete JSON
object yields no fields at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoverline.functions import nan_to_null
from hoverline.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA

# Seconds that Spark's timestamp type, 64-bit microseconds, can hold.
_MAX_SECONDS = (2**63 - 1) // 1_000_000


def payload_text(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _quoted(text: Column, field: str) -> Column:
    return text.rlike(f'"{field}"\\s*:\\s*"')


def _as_pair(text: Column, kind: str) -> Column:
    """The text parsed as the first of two array elements.

    The parser stops at the end of a value and ignores what follows. In an array
    anything behind the object is an error or a third element instead, so exactly
    two elements mean that the text is one complete JSON value. Text with single
    quotes, as a printed dictionary has, or with a bare infinity is not JSON.
    """
    strict = F.when(~_bare_infinity(text), F.concat(F.lit("["), text, F.lit(",{}]")))
    return F.from_json(strict, f"array<{kind}>", {"allowSingleQuotes": "false"})


def _bare_infinity(text: Column) -> Column:
    """True when an infinity stands outside the quoted strings."""
    outside = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"', '""')
    return (text.contains("INF") | text.contains("Infinity")) & outside.rlike("INF|Infinity")


def with_decoded_fields(df: DataFrame, text: str = "_text") -> DataFrame:
    """Add the six message fields decoded from the JSON in column ``text``.

    Exponent forms and a bare ``NaN`` are numbers. A quoted value (even a
    quoted ``NaN``) or any other JSON type is null. Unknown fields are ignored.
    A text that is not one complete JSON object gives six nulls.

    The text is parsed once. The parsed struct comes out of a one-element
    ``explode``, which filters on the fields cannot be pushed beneath, so the
    optimizer never re-parses the text inside a pushed-down filter.
    """
    t = F.col(text)
    parsed = df.withColumn("_parsed", F.explode(F.array(_as_pair(t, MESSAGE_SCHEMA.simpleString()))))
    fields = {}
    for name in MESSAGE_FIELDS:
        raw = F.get("_parsed", 0).getField(name)
        value = F.when((F.isnan(raw) | (F.abs(raw) == float("inf"))) & _quoted(t, name),
                       F.lit(None)).otherwise(raw)
        fields[name] = F.when(F.size("_parsed") == 2, value).cast("double")
    return parsed.withColumns(fields).drop("_parsed")


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object."""
    pair = _as_pair(text, "map<string,string>")
    return F.coalesce((F.size(pair) == 2) & F.get(pair, 0).isNotNull(), F.lit(False))


def event_time(timestamp: Column | str = "timestamp") -> Column:
    """Epoch seconds truncated toward zero to a whole second, as an instant.

    Null when the timestamp type cannot hold it, such as microseconds sent as seconds.
    """
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    seconds = ts.try_cast("bigint")
    return F.timestamp_seconds(F.when(seconds.between(-_MAX_SECONDS, _MAX_SECONDS), seconds))


def serial_text(key: Column | str = "key") -> Column:
    """The record key (a drone serial) as UTF-8 text; a null key stays null."""
    k = F.col(key) if isinstance(key, str) else key
    return k.cast("string")


def decode_records(records: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every topic record with its decoded fields, ``serial`` and ``event_time``.

    Records whose timestamp is missing are kept here (``timestamp`` null); see
    :func:`decode_messages` for the filtered form. ``keep`` names more record
    columns (or expressions) to carry along.
    """
    texts = records.select("partition", "offset", serial_text("key").alias("serial"),
                           payload_text("value").alias("_text"), *keep)
    decoded = with_decoded_fields(texts).drop("_text")
    ordered = ["partition", "offset", "serial", *MESSAGE_FIELDS,
               *[c for c in decoded.columns if c not in
                 ("partition", "offset", "serial", *MESSAGE_FIELDS)]]
    return decoded.select(*ordered).withColumn("event_time", event_time("timestamp"))


def decode_messages(records: DataFrame, keep: tuple = ()) -> DataFrame:
    """Decoded messages with a usable timestamp; resent records are all kept."""
    return decode_records(records, keep).where(F.col("timestamp").isNotNull())


def undecodable_messages(records: DataFrame) -> DataFrame:
    """Records the decoder drops, with the reason: ``not_json`` or ``no_timestamp``."""
    texts = records.select("partition", "offset", serial_text("key").alias("serial"),
                           payload_text("value").alias("payload"))
    decoded = with_decoded_fields(texts, "payload")
    reason = F.when(is_json_object(F.col("payload")), F.lit("no_timestamp")) \
        .otherwise(F.lit("not_json"))
    return (decoded
            .where(F.col("timestamp").isNull())
            .select("partition", "offset", "serial", reason.alias("reason"), "payload"))


def message_payload(df: DataFrame) -> Column:
    """UTF-8 JSON payload of the six fields with explicit nulls, as binary."""
    body = F.struct(*[F.col(name) for name in MESSAGE_FIELDS])
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def to_messages(df: DataFrame, sources: dict[str, str], timestamp: Column) -> DataFrame:
    """Pick and rename the six message fields; NaN or null becomes null."""
    return df.withColumns({
        "timestamp": nan_to_null(timestamp),
        **{field: nan_to_null(F.col(src)) for field, src in sources.items()},
    })
