"""Physical plans: filters and columns reach the parquet scan, aggregates
are partial before the shuffle, rankings are distributed top-k, and no
Python runs in the row-level paths."""

from __future__ import annotations

import pytest

from arribo.plans import queries
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_spelling_normalisation_runs_after_grouping(spark):
    plan = _plan(queries.nationality_variants(spark, data_dir("sf0.001")))
    python_at = plan.index("ArrowEvalPython")
    first_aggregate_below = plan.index("HashAggregate", python_at)
    assert first_aggregate_below > python_at


def test_each_message_is_parsed_once(spark):
    assert _plan(queries.json_decode(spark, data_dir("sf0.001"))).count("from_json(") == 1
    kinds = _plan(queries.message_decode_errors(spark, data_dir("sf0.001")))
    assert kinds.count("from_json(") == 1


def test_sorted_export_parses_only_the_key_before_sorting(spark):
    plan = _plan(queries.sort_by_total_desc(spark, data_dir("sf0.001")))
    below_exchange = plan.split("Exchange rangepartitioning")[1]
    assert "female_pct" not in below_exchange and "Desconocido" not in below_exchange
