"""One rule for JSON payloads, in decoding and in the counts of outcomes."""

from __future__ import annotations

import pytest

from arribo.functions.messages import decode_json_messages, with_json_kind

GOOD = '{"Año":"2019","Mes":"Enero","Nacionalidad":"Alfa","Total":7}'

# Made-up payloads: (text, nationality, total, outcome).
PAYLOADS = [
    (GOOD, "Alfa", 7, "ok"),
    (f" {GOOD}\n", "Alfa", 7, "ok"),
    (f"{GOOD} {GOOD}", None, None, "malformed"),
    (f"{GOOD},{GOOD}", None, None, "malformed"),
    (GOOD + " }", None, None, "malformed"),
    (GOOD[:-9], None, None, "malformed"),
    ("{'Nacionalidad':'Alfa'}", None, None, "malformed"),
    ('{"Nacionalidad":123,"Total":7}', None, 7, "ok"),
    ('{"Nacionalidad":{"a":1},"Total":7}', None, 7, "ok"),
    ('{"Nacionalidad":"Alfa","Total":"7"}', "Alfa", None, "bad_field"),
    ('{"Nacionalidad":"Alfa","Total":null}', "Alfa", None, "bad_field"),
    ('{"Nacionalidad":"Alfa","Total":7.5}', "Alfa", None, "bad_field"),
    ('{"Nacionalidad":"Alfa","Total":3000000000}', "Alfa", None, "bad_field"),
    ('{"Nacionalidad":"Alfa","Latitud":"NaN","Longitud":1.5}', "Alfa", None, "ok"),
    ('{"Total":5,"Nacionalidad":"X"}],"x":[{}', None, None, "malformed"),
    ('{"Nacionalidad":"Alfa [x]","Total":7}', "Alfa [x]", 7, "ok"),
    ("{}", None, None, "ok"),
    ("[]", None, None, "malformed"),
    ("", None, None, "empty"),
    (None, None, None, "null"),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_payloads(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [(i, None if text is None else text.encode()) for i, (text, *_) in enumerate(PAYLOADS)]
        messages = spark.createDataFrame(rows, "offset int, value binary")
        decoded = {r["offset"]: r for r in decode_json_messages(messages, ["offset"]).collect()}
        kinds = {r["offset"]: r["kind"] for r in with_json_kind(messages, ["offset"]).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    got = [(text, decoded[i]["nationality"], decoded[i]["total"], kinds[i]) for i, (text, *_) in enumerate(PAYLOADS)]
    assert got == PAYLOADS
    assert decoded[13]["latitude"] is None and decoded[13]["longitude"] == 1.5


def test_years(spark):
    years = [("-5", -5), ("2019", 2019), ('"2019"', 2019), ('"-5"', None), ("5.0", None), ("3000000000", None), ("null", None), ('" 5"', None)]
    messages = spark.createDataFrame([(i, f'{{"Año":{text}}}'.encode()) for i, (text, _) in enumerate(years)], "offset int, value binary")
    decoded = {row["offset"]: row["year"] for row in decode_json_messages(messages, ["offset"]).collect()}
    assert [decoded[i] for i in range(len(years))] == [year for _, year in years]
