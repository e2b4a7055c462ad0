"""Encoding and decoding of arrival messages.

Two message formats travel on the topics: JSON records and unquoted
comma-delimited lines.  Only the binary ``value`` of a message is used.
Decoders add typed fields to a DataFrame of messages; a payload that does
not decode gives NULL fields rather than an error, and its message is still
counted by the aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arribo.functions.parsing import coordinates, parse_count_or_zero, parse_int
from arribo.schema import (
    DELIMITED_COUNT_FIELDS,
    DELIMITED_FIELDS,
    JSON_COUNT_KEYS,
    JSON_MESSAGE_SCHEMA,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str = "value") -> Column:
    """The binary payload decoded as UTF-8 text."""
    return _col(value).cast("string")


# --- JSON --------------------------------------------------------------------
#
# Decoders parse each payload once, in a projection of its own, and read the
# fields from that parsed column in the next one.  Reading fields straight
# off ``from_json(...)`` inside one projection would let Spark's JSON
# optimisation split the parse into one parse per field, and a parse used
# inside later CASE branches is not shared between them.

_RECORD = "_record"
_PAYLOAD = "_payload"
_PARSED = "_parsed"
_FIELDS = "_fields"


_JSON_WHITE_SPACE = " \t\n\r"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def looks_like_object(value: Column | str = "value") -> Column:
    """True when the payload, without surrounding JSON white space, starts
    with ``{`` and ends with ``}``.  Spark's JSON parsers stop after the
    first value and accept trailing text (``{...} x``); this check rejects
    such payloads before parsing."""
    text = F.btrim(payload_text(value), F.lit(_JSON_WHITE_SPACE))
    return text.startswith("{") & text.endswith("}")


def parse_json_objects(value: Column | str = "value", schema: T.StructType = JSON_MESSAGE_SCHEMA) -> Column:
    """The JSON objects of a payload, parsed against ``schema`` (keyed by the
    message's own key names) as the only element of an array.

    The array sits in an object of its own, so that a second value or a stray
    bracket in the payload breaks the whole; :func:`only_object` takes the
    record out in the next projection.  A payload with closing brackets could
    end that array itself and add keys behind it, so its wrapping object must
    also have no second key; other payloads are spared that check.
    """
    text = F.concat(F.lit('{"objects":['), payload_text(value), F.lit("]}"))
    wrapped = T.StructType([T.StructField("objects", T.ArrayType(schema))])
    closed = payload_text(value).contains("]") & (F.size(F.json_object_keys(text)) > 1)
    return F.when(looks_like_object(value) & ~closed, F.from_json(text, wrapped, _STRICT_JSON))


def only_object(parsed: Column) -> Column:
    """The record of a payload that is exactly one JSON object, else NULL."""
    return F.when(F.size(parsed["objects"]) == 1, parsed["objects"][0])


def _json_string(field: Column) -> Column:
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _json_year(field: Column) -> Column:
    """A JSON integer, or a JSON string of digits, within the 32-bit range."""
    text = _json_string(field)
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "int")).when(
        text.rlike(r"^[0-9]+$"), text.try_cast("int")
    )


def json_record_fields(record: Column) -> list[Column]:
    """Typed fields, in the library's column names, of a parsed record.

    ``year`` is the ``Año`` value when it is a JSON integer or a string of
    digits within the 32-bit range; text fields are JSON strings; counts are
    JSON integers in range; the
    coordinates are JSON numbers.  Absent keys and fields of the wrong JSON
    type are NULL; extra keys are ignored; an empty, cut-short or otherwise
    unparsable payload gives NULL in every field.
    """
    return [
        _json_year(record["Año"]).alias("year"),
        _json_string(record["Mes"]).alias("month"),
        _json_string(record["Nacionalidad"]).alias("nationality"),
        F.coalesce(_json_string(record["Codigo Iso 3166"]), _json_string(record["Código Iso 3166"])).alias("iso_code"),
        record["Femenino"].alias("female"),
        record["Masculino"].alias("male"),
        record["Total"].alias("total"),
        record["Latitud"].alias("latitude"),
        record["Longitud"].alias("longitude"),
    ]


def decode_json_messages(messages: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """``keep`` columns and the decoded fields of every JSON message."""
    parsed = messages.select(*keep, parse_json_objects(value).alias(_RECORD))
    return parsed.select(*keep, *json_record_fields(only_object(F.col(_RECORD))))


def _is_json_int32(field: Column) -> Column:
    return (F.schema_of_variant(field) == "BIGINT") & F.try_variant_get(field, "$", "int").isNotNull()


def json_payload_kind(payload: Column, parsed: Column) -> Column:
    """Decoding outcome of a JSON payload given its record with the counts as
    variants (NULL when it is not one JSON object), the first that applies: ``null``, ``empty`` (zero bytes), ``malformed`` (not one
    JSON object), ``bad_field`` (a count key present but not a JSON integer
    within the 32-bit range), ``ok``."""
    bad_field = F.lit(False)
    for key in JSON_COUNT_KEYS:
        field = parsed[key]
        bad_field = bad_field | (field.isNotNull() & ~F.coalesce(_is_json_int32(field), F.lit(False)))
    return (
        F.when(payload.isNull(), "null")
        .when(F.octet_length(payload) == 0, "empty")
        .when(parsed.isNull(), "malformed")
        .when(bad_field, "bad_field")
        .otherwise("ok")
    )


def with_json_kind(messages: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """``keep`` columns and the decoding outcome (``kind``) of every JSON
    message."""
    counts = T.StructType([T.StructField(key, T.VariantType()) for key in JSON_COUNT_KEYS])
    parsed = messages.select(*keep, F.col(value).alias(_PAYLOAD), parse_json_objects(value, counts).alias(_PARSED))
    return parsed.select(*keep, json_payload_kind(F.col(_PAYLOAD), only_object(F.col(_PARSED))).alias("kind"))


def encode_json(fields: dict[str, Column]) -> Column:
    """UTF-8 JSON object of the given key -> column mapping, NULL written as
    JSON null, as a binary message value."""
    body = F.struct(*[c.alias(k) for k, c in fields.items()])
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")


def arrival_json_value(
    year: Column | str = "year",
    month: Column | str = "month",
    nationality: Column | str = "nationality",
    iso_code: Column | str = "iso_code",
    female: Column | str = "female",
    male: Column | str = "male",
    total: Column | str = "total",
    lat_lon: Column | str = "lat_lon",
) -> Column:
    """The published message of one raw arrival row.

    Text fields are sent as they are; counts become integers with a missing
    count sent as 0 and unparsable text as null; the coordinate text becomes
    two numbers, both null when malformed.  The combined coordinate column
    and the unspecified count are not sent.
    """
    lat, lon = coordinates(lat_lon)
    return encode_json(
        {
            "Año": _col(year),
            "Mes": _col(month),
            "Nacionalidad": _col(nationality),
            "Codigo Iso 3166": _col(iso_code),
            "Femenino": parse_count_or_zero(female),
            "Masculino": parse_count_or_zero(male),
            "Total": parse_count_or_zero(total),
            "Latitud": lat,
            "Longitud": lon,
        }
    )


# --- delimited -----------------------------------------------------------------


def delimited_fields(value: Column | str = "value") -> Column:
    """The payload split at every comma, quotes ignored."""
    return F.split(payload_text(value), ",")


def delimited_record_fields(fields: Column) -> list[Column]:
    """The seven positional fields of a split delimited message.

    A missing field is NULL, fields after the seventh are ignored and an
    empty field stays the empty string; text is not trimmed.  The counts are
    integers when, ignoring surrounding white space, they are an optional
    sign and digits within the 32-bit range.  A NULL payload gives seven
    NULLs.
    """
    out = []
    for i, name in enumerate(DELIMITED_FIELDS):
        field = F.get(fields, i)
        if name in DELIMITED_COUNT_FIELDS:
            field = parse_int(field)
        out.append(field.alias(name))
    return out


def decode_delimited_messages(messages: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """``keep`` columns and the seven fields of every delimited message."""
    split = messages.select(*keep, delimited_fields(value).alias(_FIELDS))
    return split.select(*keep, *delimited_record_fields(F.col(_FIELDS)))


def delimited_payload_kind(payload: Column, fields: Column) -> Column:
    """Decoding outcome of a delimited payload given its split fields, the
    first that applies: ``null``, ``empty``, ``short`` (fewer than seven
    fields), ``long`` (more than seven), ``bad_count`` (a non-empty count
    field that is not an integer within the 32-bit range), ``ok``."""
    n = F.size(fields)
    bad = F.lit(False)
    for i in (4, 5, 6):
        field = F.get(fields, i)
        bad = bad | ((field != "") & parse_int(field).isNull())
    return (
        F.when(payload.isNull(), "null")
        .when(F.octet_length(payload) == 0, "empty")
        .when(n < 7, "short")
        .when(n > 7, "long")
        .when(bad, "bad_count")
        .otherwise("ok")
    )


def with_delimited_kind(messages: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """``keep`` columns and the decoding outcome (``kind``) of every
    delimited message."""
    split = messages.select(*keep, F.col(value).alias(_PAYLOAD), delimited_fields(value).alias(_FIELDS))
    return split.select(*keep, delimited_payload_kind(F.col(_PAYLOAD), F.col(_FIELDS)).alias("kind"))
