"""Column expressions: parsing raw report text and encoding/decoding messages."""

from arribo.functions.messages import (
    arrival_json_value,
    decode_delimited_messages,
    decode_json_messages,
    encode_json,
    payload_text,
    with_delimited_kind,
    with_json_kind,
)
from arribo.functions.parsing import (
    coordinates,
    is_valid_coordinates,
    is_valid_iso_code,
    is_valid_year,
    month_number,
    normalized_iso_code,
    parse_count_or_zero,
    parse_decimal,
    parse_grouped_int,
    parse_int,
    parse_iso_date,
    percentage,
    strip_ws,
)

__all__ = [
    "arrival_json_value",
    "coordinates",
    "decode_delimited_messages",
    "decode_json_messages",
    "encode_json",
    "is_valid_coordinates",
    "is_valid_iso_code",
    "is_valid_year",
    "month_number",
    "normalized_iso_code",
    "parse_count_or_zero",
    "parse_decimal",
    "parse_grouped_int",
    "parse_int",
    "parse_iso_date",
    "payload_text",
    "percentage",
    "strip_ws",
    "with_delimited_kind",
    "with_json_kind",
]
