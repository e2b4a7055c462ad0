"""Column functions on small made-up values, under both ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arribo.functions import (
    arrival_json_value,
    coordinates,
    decode_delimited_messages,
    decode_json_messages,
    month_number,
    normalized_iso_code,
    parse_count_or_zero,
    parse_decimal,
    parse_grouped_int,
    parse_int,
    parse_iso_date,
    percentage,
    with_delimited_kind,
    with_json_kind,
)
from arribo.sources.topics import kafka_source_options


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


COUNT_TEXT = ["1,234", " 7", "n/a", "12.0", "2147483648", "-2147483648", "1,2,3", "+5", None, "", "1,234,567", "-", "7\r"]


def test_parse_int_keeps_grouped_counts_null(spark, ansi):
    got = _eval(spark, COUNT_TEXT, parse_int)
    assert got == [None, 7, None, None, None, -2147483648, None, 5, None, None, None, None, 7]


def test_parse_grouped_int_deletes_every_comma(spark, ansi):
    got = _eval(spark, COUNT_TEXT, parse_grouped_int)
    assert got == [1234, 7, None, None, None, -2147483648, 123, 5, None, None, 1234567, None, 7]


def test_missing_count_becomes_zero_but_bad_text_stays_null(spark, ansi):
    assert _eval(spark, COUNT_TEXT, parse_count_or_zero) == [
        1234, 7, None, None, None, -2147483648, 123, 5, 0, None, 1234567, None, 7,
    ]
    empty_too = _eval(spark, [None, "", "n/a"], lambda c: parse_count_or_zero(c, empty_is_zero=True))
    assert empty_too == [0, 0, None]


def test_month_number(spark, ansi):
    values = ["Enero", " septiembre ", "SEPTIEMBRE", "09", "9", "13", "00", "012", None, "Setiembre", "Diciembre"]
    assert _eval(spark, values, month_number) == [1, 9, 9, 9, 9, None, None, None, None, None, 12]


def test_coordinates(spark, ansi):
    values = ["4.5, -74.25", "4.5,-74.25", "(10.5, -66.75)", "1,2,3", "7.5,x", "12.5", "1.5e+3, 2", "nan, 1", "inf, 1", None, "0,0", "-1.5E-2, .5"]
    lat = _eval(spark, values, lambda c: coordinates(c)[0])
    lon = _eval(spark, values, lambda c: coordinates(c)[1])
    assert lat == [4.5, 4.5, None, None, None, None, 1500.0, None, None, None, 0.0, -0.015]
    assert lon == [-74.25, -74.25, None, None, None, None, 2.0, None, None, None, 0.0, 0.5]


def test_decimal_and_dates(spark, ansi):
    assert _eval(spark, ["1,234.50", "N/D", " 7 ", "7.", None, "-3"], parse_decimal) == [1234.5, None, 7.0, None, None, -3.0]
    dates = _eval(spark, ["2024-02-29", "2023-02-30", "01/02/2024", "2024-1-05", None], parse_iso_date)
    assert dates == [dt.date(2024, 2, 29), None, None, None, None]


def test_iso_code_normalisation(spark, ansi):
    assert _eval(spark, ["8", "008", " 12 ", "1234", "x1", None], normalized_iso_code) == ["008", "008", "012", None, None, None]


def test_percentage_is_null_for_zero_total(spark, ansi):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 5), (3, None)], "f int, t int")
    assert [r[0] for r in df.select(percentage("f", "t")).collect()] == [25.0, None, None, None]


# --- messages -------------------------------------------------------------------

# Made-up delimited payloads.
DELIMITED = [
    "2019,Enero,Alfa,101,3,4,7",
    "2019,Enero,Alfa",
    "2019,Enero,Alfa,101,3,4,7,x",
    "2019,Enero,,101,3,4,7",
    '2019,Enero,"Gamma, Rep.",103,3,4,7',
    "2019,Enero,Alfa,101, 3,4,7\r",
    "2019,Enero,Alfa,101,3,n/a,7",
    None,
    "",
]


def _messages(spark, payloads):
    rows = [(i, None if p is None else bytearray(p.encode("utf-8"))) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "i int, value binary").orderBy("i")


def test_decode_delimited(spark, ansi):
    rows = decode_delimited_messages(_messages(spark, DELIMITED), ["i"]).orderBy("i").drop("i").collect()
    assert tuple(rows[0]) == ("2019", "Enero", "Alfa", "101", 3, 4, 7)
    assert tuple(rows[1]) == ("2019", "Enero", "Alfa", None, None, None, None)
    assert tuple(rows[2]) == ("2019", "Enero", "Alfa", "101", 3, 4, 7)
    assert rows[3]["nationality"] == ""
    assert rows[4]["nationality"] == '"Gamma' and rows[4]["total"] == 4
    assert (rows[5]["female"], rows[5]["total"]) == (3, 7)
    assert rows[6]["male"] is None
    assert tuple(rows[7]) == (None,) * 7
    assert tuple(rows[8]) == ("", None, None, None, None, None, None)


def test_delimited_kinds(spark, ansi):
    kinds = [r["kind"] for r in with_delimited_kind(_messages(spark, DELIMITED), ["i"]).orderBy("i").collect()]
    assert kinds == ["ok", "short", "long", "ok", "long", "ok", "bad_count", "null", "empty"]


# Made-up JSON payloads.
JSON = [
    '{"Año":"2019","Nacionalidad":"Alfa","Total":7}',
    '{"A\\u00f1o":2019,"Nacionalidad":"Alfa","Total":"7"}',
    '{"Nacionalidad":"Alfa","Latitud":4.5,"extra":1}',
    '{"Nacionalidad":"Alfa","Total":7.5}',
    '{"Nacionalidad":"Alfa","Total":2147483648}',
    '{"Nacionalidad":"Zeta","Código Iso 3166":"008","Femenino":1,"Masculino":2,"Total":3,"Longitud":-7}',
    '{"Año": "20',
    "",
    None,
    "[1, 2]",
    '{"Nacionalidad":"Alfa","Total":null}',
    '{"Nacionalidad":"Alfa","Total":7} x',
    ' {"Nacionalidad":"Beta","Total":8}\n',
]


def test_decode_json(spark, ansi):
    rows = decode_json_messages(_messages(spark, JSON), ["i"]).orderBy("i").drop("i").collect()
    assert (rows[0]["year"], rows[0]["nationality"], rows[0]["total"]) == (2019, "Alfa", 7)
    assert (rows[1]["year"], rows[1]["total"]) == (2019, None)
    assert (rows[2]["latitude"], rows[2]["total"]) == (4.5, None)
    assert rows[3]["total"] is None and rows[4]["total"] is None
    assert (rows[5]["iso_code"], rows[5]["female"], rows[5]["longitude"]) == ("008", 1, -7.0)
    for i in (6, 7, 8, 9, 11):
        assert all(v is None for v in rows[i]), i
    assert (rows[12]["nationality"], rows[12]["total"]) == ("Beta", 8)


def test_json_kinds(spark, ansi):
    kinds = [r["kind"] for r in with_json_kind(_messages(spark, JSON), ["i"]).orderBy("i").collect()]
    assert kinds == [
        "ok", "bad_field", "ok", "bad_field", "bad_field", "ok", "malformed", "empty", "null", "malformed", "bad_field",
        "malformed", "ok",
    ]


def test_published_json_decodes_back(spark, ansi):
    raw = spark.createDataFrame(
        [("2019", "Enero", "Alfa", "008", "30,000", None, "n/a", "4.5, -74.25"), ("2020", None, None, None, "1", "2", "3", "(1, 2)")],
        "year string, month string, nationality string, iso_code string, female string, male string, total string, lat_lon string",
    )
    messages = raw.select(F.monotonically_increasing_id().alias("i"), arrival_json_value().alias("value"))
    out = decode_json_messages(messages, ["i"]).orderBy("i").drop("i").collect()
    assert tuple(out[0]) == (2019, "Enero", "Alfa", "008", 30000, 0, None, 4.5, -74.25)
    assert tuple(out[1]) == (2020, None, None, None, 1, 2, 3, None, None)


def test_kafka_subscription_options():
    assert kafka_source_options("broker:9092", "ingresos_extranjeros") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ingresos_extranjeros",
        "startingOffsets": "latest",
    }
    capped = kafka_source_options("broker:9092", "sensor_data_analisis", "earliest", max_offsets_per_trigger=10000)
    assert (capped["startingOffsets"], capped["maxOffsetsPerTrigger"]) == ("earliest", "10000")


def test_csv_field_count_handles_quotes_and_long_fields(spark):
    from arribo.operators.quality import csv_field_count

    # Made-up lines: a very long quoted field full of escaped quotes, an
    # unclosed quote, a doubled quote and a trailing carriage return.
    long_field = '"' + ('ab,"",' * 40000) + '"'
    lines = ["a," + long_field + ",c", 'x,"un,closed', '1,"a""b",3', "1,2,3\r", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(csv_field_count(F.col("line"))).collect()]
    assert got == [3, 2, 3, 3, 1]


def test_fill_nulls_never_silently_skips(spark, ansi):
    from arribo.operators.cleaning import fill_nulls

    df = spark.createDataFrame([(None, None, None), (5, "7", "x")], "n int, t string, keep string")
    out = fill_nulls(df, {"n": "Desconocido", "t": 0, "absent": 1}).orderBy("keep")
    assert dict(out.dtypes) == {"n": "string", "t": "string", "keep": "string"}
    assert [tuple(r) for r in out.collect()] == [("Desconocido", "0", None), ("5", "7", "x")]


def test_projection_and_renaming_operators(spark):
    from arribo.operators.cleaning import drop_columns, project, rename, with_percentage

    # Made-up rows with the source headers.
    df = spark.createDataFrame([("Alfa", 3, 4, "x")], "Nacionalidad string, Femenino int, Total int, Indefinido string")
    renamed = rename(df, {"Nacionalidad": "nationality", "Femenino": "female", "Absent": "ignored"})
    assert renamed.columns == ["nationality", "female", "Total", "Indefinido"]
    dropped = drop_columns(renamed, ["Indefinido", "Absent"])
    assert dropped.columns == ["nationality", "female", "Total"]
    assert project(dropped, ["Total", "nationality"]).columns == ["Total", "nationality"]
    assert with_percentage(dropped, "female", "Total", "female_pct").first()["female_pct"] == 75.0


def test_json_that_is_not_strict_is_rejected(spark):
    # Made-up payloads: single quotes, and a coordinate that is no number.
    rows = [("{'Total': 5}",), ('{"Total": 5, "Latitud": "NaN"}',), ('{"Total": 5}',)]
    decoded = decode_json_messages(spark.createDataFrame(rows, "value string").selectExpr("cast(value AS binary) AS value"))
    assert [(row.total, row.latitude) for row in decoded.collect()][::2] == [(None, None), (5, None)]
    assert decoded.where("isnan(latitude)").count() == 0
