"""Staging equals a plain-Python reading of its rules for random, messy inputs.

Rows are generated from small vocabularies, so keys repeat and ties are
common; values include NULL, NaN, malformed and negative numbers.  All rows
are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotemart import schemas
from quotemart.operators import staging

SYMBOLS = ["aaa", " AAA ", "Aaa", "bbb", None, "b\tb"]
NAMES = ["Alpha", " Alpha ", "Beta", "", None]
NUMBERS = ["10", "0", "-1", "NaN", "x", "", None, "12.5", "1e3"]
TIMES = ["2024-03-31T08:00:00", "2024-03-31 08:00:00", "2024-03-31T20:00:00", "n/a", "", None,
         "2024-04-01T00:00:00"]

row = st.tuples(st.sampled_from(SYMBOLS), st.sampled_from(NAMES),
                *[st.sampled_from(NUMBERS) for _ in range(9)], st.sampled_from(TIMES),
                st.just(dt.date(2024, 4, 1)))


def _num(t):
    if t is None:
        return None
    try:
        return float(t)
    except ValueError:
        return None


def _desc(v):
    return (1,) if v is None else ((0, 0) if math.isnan(v) else (0, 1, -v))


def _asc(v):
    return (1,) if v is None else ((0, 1) if isinstance(v, float) and math.isnan(v) else (0, 0, v))


def python_stage(rows):
    kept = {}
    for r in rows:
        coin = r[0].strip(" ").lower() if r[0] is not None else None
        name = r[1].strip(" ") if r[1] is not None else None
        m = [_num(x) for x in r[2:11]]
        ts = None
        if r[11] not in (None, "", "n/a"):
            ts = dt.datetime.fromisoformat(r[11].replace(" ", "T"))
        price = m[0]
        if coin is None or name is None or ts is None or price is None or not (math.isnan(price) or price >= 0):
            continue
        out = (coin, name, coin, price, m[1], m[2], *m[3:], ts, ts.date())
        kept.setdefault((coin, ts), []).append(out)
    result = []
    for cands in kept.values():
        def key(o):
            return (_desc(o[4]), _desc(o[5]), _desc(o[3]), _asc(o[1]), _asc(o[2]),
                    *[_asc(x) for x in o[6:12]], _asc(o[13]))
        result.append(min(cands, key=key))
    return result


def _norm(rows):
    return sorted(tuple(("nan",) if isinstance(v, float) and math.isnan(v) else (repr(v),) for v in r)
                  for r in rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=40), parts=st.integers(1, 5))
def test_staged_quotes_match_the_rules_whatever_the_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, schemas.RAW_QUOTES).repartition(parts)
    got = [tuple(r) for r in staging.stage_quotes(df).collect()]
    assert _norm(got) == _norm(python_stage(rows))
