"""Published messages against a plain-Python rendering of the same rows."""

from __future__ import annotations

import json
import re

import pytest

from arribo.plans import queries
from arribo.sources.tables import read_table
from tests.conftest import data_dir

_INT = re.compile(r"[+-]?[0-9]+")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_WS = " \t\n\r\x0b\x0c"


def _count(text):
    if text is None:
        return 0
    s = text.replace(",", "").strip(_WS)
    if _INT.fullmatch(s) and -(2**31) <= int(s) < 2**31:
        return int(s)
    return None


def _point(text):
    if text is None:
        return None, None
    parts = [p.strip(_WS) for p in text.split(",")]
    if len(parts) == 2 and all(_NUMBER.fullmatch(p) for p in parts):
        return float(parts[0]), float(parts[1])
    return None, None


def _expected(row):
    lat, lon = _point(row["lat_lon"])
    return {
        "Año": row["year"],
        "Mes": row["month"],
        "Nacionalidad": row["nationality"],
        "Codigo Iso 3166": row["iso_code"],
        "Femenino": _count(row["female"]),
        "Masculino": _count(row["male"]),
        "Total": _count(row["total"]),
        "Latitud": lat,
        "Longitud": lon,
    }


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_published_messages(spark, dataset):
    folder = data_dir(dataset)
    raw = read_table(spark, folder, "arrivals_raw").collect()
    published = queries.arrivals_publish_json(spark, folder).collect()
    assert len(published) == len(raw)
    got = sorted(
        ((r["source_file"], r["line_no"], json.dumps(json.loads(bytes(r["value"]).decode("utf-8")), sort_keys=True))
         for r in published)
    )
    want = sorted(
        ((r["source_file"], r["line_no"], json.dumps(_expected(r), sort_keys=True)) for r in raw)
    )
    assert got == want
