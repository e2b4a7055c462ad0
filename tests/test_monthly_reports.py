"""Loads, streams and monthly reports against plain Python over the same tables."""

from __future__ import annotations

import calendar
import csv
import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from arribo.plans import queries
from arribo.schema import MONTH_NAMES
from tests.conftest import data_dir

WHITE = " \t\n\r\x0b\x0c"
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
COUNTS = ["female", "male", "unspecified", "total"]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


def _rows(folder: str, table: str) -> list[dict]:
    found = duckdb.sql(f"SET TimeZone = 'UTC'; SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def _int(text: str | None, commas: bool = True) -> int | None:
    text = (text or "").replace(",", "" if commas else ",").strip(WHITE)
    return int(text) if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31 else None


def _month(text) -> int | None:
    text = text.strip(WHITE).lower() if isinstance(text, str) else ""
    if text in MONTH_NAMES:
        return MONTH_NAMES.index(text) + 1
    return int(text) if re.fullmatch("[0-9]{1,2}", text) and 1 <= int(text) <= 12 else None


def _fold(text: str | None) -> str | None:
    return None if text is None else unicodedata.normalize("NFC", text.strip(WHITE)).lower()


def _point(text: str | None) -> tuple[float, float] | None:
    parts = [part.strip(WHITE) for part in (text or "").split(",")]
    return tuple(map(float, parts)) if len(parts) == 2 and all(re.fullmatch(NUMBER, part) for part in parts) else None


def _sum(values) -> int | None:
    values = [value for value in values if value is not None]
    return sum(values) if values else None


def _most(counts: Counter):
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def _found(frame) -> Counter:
    return Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in frame.collect())


def _payload(value) -> dict | None:
    try:
        found = json.loads(bytes(value or b"").decode(), parse_constant=lambda name: 1 / 0)
    except (ValueError, ArithmeticError):
        return None
    return found if isinstance(found, dict) else None


def _json_int(value) -> int | None:
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def _json_fields(value) -> tuple:
    record = _payload(value) or {}
    year, name = record.get("Año"), record.get("Nacionalidad")
    year = _int(year) if isinstance(year, str) and re.fullmatch("[0-9]+", year) else _json_int(year)
    return year, _month(record.get("Mes")), name if isinstance(name, str) else None, *(_json_int(record.get(key)) for key in ("Femenino", "Masculino", "Total"))


def _release(folder: str) -> dict[tuple, tuple]:
    raw = list({(row["source_file"], row["line_no"]): row for row in _rows(folder, "arrivals_raw")}.values())
    lines, codes, points = defaultdict(list), defaultdict(Counter), defaultdict(Counter)
    for row in raw:
        name = _fold(row["nationality"])
        key = _int(row["year"]), _month(row["month"]), name
        if None not in key:
            lines[key].append(row)
        if name is not None:
            code, point = (row["iso_code"] or "").strip(WHITE), _point(row["lat_lon"])
            codes[name].update([code.zfill(3)] if re.fullmatch("[0-9]{1,3}", code) else [])
            points[name].update([point] if point else [])
    out = {}
    for key, own in lines.items():
        last = max((row["loaded_at"], row["source_file"]) for row in own)
        own = [row for row in own if (row["loaded_at"], row["source_file"]) == last]
        out[key] = (_most(codes[key[2]]), *(_sum(_int(row[name]) for row in own) for name in COUNTS), *(_most(points[key[2]]) or (None, None)))
    return out


def _day(text: str | None) -> dt.date | None:
    try:
        return dt.date.fromisoformat(text) if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None
    except ValueError:
        return None


def _exports(folder: str) -> list[tuple]:
    """File, line number, header names and fields of every data line."""
    lines = {(row["source_file"], row["line_no"]): row["line"].removesuffix("\r").removeprefix("﻿") for row in _rows(folder, "arrival_csv_lines")}
    fields = {place: next(csv.reader([line]), []) for place, line in lines.items()}
    return [(*place, fields[place[0], 1], own) for place, own in fields.items() if place[1] > 1]


def test_curated_changes(spark, folder):
    def curated(rows):
        best = {}
        for row in rows:
            key = _int(row["year"]), _month(row["month"]), row["nationality"]
            order = row["loaded_at"], row["source_file"], row["line_no"]
            if None not in key and (key not in best or order > best[key][0]):
                best[key] = order, (row["iso_code"], *(_int(row[name]) for name in COUNTS), row["source_file"], row["line_no"])
        return {key: values for key, (_, values) in best.items()}

    raw = _rows(folder, "arrivals_raw")
    since = dt.datetime(2019, 1, 1, tzinfo=next((row["loaded_at"].tzinfo for row in raw), None))
    before, after = curated(row for row in raw if row["loaded_at"] < since), curated(raw)
    expected = Counter((*key, *values, "updated" if key in before else "inserted") for key, values in after.items() if before.get(key) != values)
    assert _found(queries.curated_changes(spark, folder).drop("loaded_at")) == expected and expected


def test_late_totals_and_latest_figures(spark, folder):
    sums, latest = defaultdict(list), {}
    for row in _rows(folder, "monthly_messages"):
        year, month, name, *figures = _json_fields(row["value"])
        if year is None or month is None:
            continue
        sent = row["timestamp"]
        if sent.year * 12 + sent.month - year * 12 - month <= 3:
            sums[year, month, name].append(figures[-1])
        order = sent, row["partition"], row["offset"]
        if name is not None and order > latest.get((year, month, name), (order[:0],))[0]:
            latest[year, month, name] = order, figures
    assert _found(queries.stream_late_totals(spark, folder)) == Counter((*key, _sum(values)) for key, values in sums.items())
    result = queries.stream_latest_figures(spark, folder).drop("timestamp")
    assert _found(result) == Counter((*key, *figures, *order[1:]) for key, (order, figures) in latest.items())


def _reason(row: dict, is_json: bool) -> str | None:
    value = row["value"]
    if not value:
        return "null" if value is None else "empty"
    if is_json:
        record = _payload(value)
        if record is None:
            return "malformed"
        return "bad_field" if any(key in record and _json_int(record[key]) is None for key in ("Femenino", "Masculino", "Total")) else None
    fields = bytes(value).decode().split(",")
    if len(fields) != 7:
        return "short" if len(fields) < 7 else "long"
    return "bad_count" if any(field and _int(field) is None for field in fields[4:]) else None


def test_dead_letters(spark, folder):
    expected = Counter()
    for table in ("arrival_messages", "arrival_lines"):
        for row in _rows(folder, table):
            reason = _reason(row, table == "arrival_messages")
            expected.update([(row["topic"], row["partition"], row["offset"], reason, row["value"])] if reason else [])
    assert _found(queries.stream_dead_letters(spark, folder)) == expected and expected
