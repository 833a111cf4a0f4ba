"""Loading into an in-memory Derby database and reading back."""

from __future__ import annotations

import math
import uuid

import pytest

from quotemart import jobs
from quotemart.operators import facts
from quotemart.plans.warehouse import Warehouse, stage_raw
from tests.compare import _rows, duck
from tests.conftest import tables


def _nan_to_none(v):
    return None if isinstance(v, float) and math.isnan(v) else v


def test_database_answer_equals_reference_after_two_loads(spark):
    """A second load appends nothing.  Derby has no NaN, so NaN measures come back as NULL."""
    folder = tables("odd")
    database = {"url": f"jdbc:derby:memory:test_{uuid.uuid4().hex[:10]};create=true", "nan_as_null": True,
                "properties": {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}}
    jobs.load_warehouse_jdbc_job(spark, folder, **database)
    got = jobs.load_warehouse_jdbc_job(spark, folder, **database)
    expected = duck(folder).sql(facts.REFRESH_WAREHOUSE_SQL).fetchall()
    assert _rows([tuple(r) for r in got.collect()]) == _rows(
        [tuple(_nan_to_none(v) for v in r) for r in expected])
