"""Approximate reports stay inside their error bounds against exact answers."""

from __future__ import annotations

import bisect

import pytest

from tests.sqlcheck import duckdb_rows
from tradeyard.plans import indicators
from tradeyard.plans.sql_parts import curated_history_cte


@pytest.fixture(params=["sf01_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_complexes_within_bounds(spark, tables):
    _, exact = duckdb_rows(indicators.APPROX_DISTINCT_COMPLEXES_EXACT_SQL, tables)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = {(r.sgg_code, r.year): (r.complexes_est, r.trades)
           for r in indicators.approx_distinct_complexes(spark, tables).collect()}
    assert got.keys() == exact.keys()
    errors = []
    for k, (n, trades) in exact.items():
        est, t = got[k]
        assert t == trades
        errors.append(abs(est - n) / n if n else float(est != 0))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles_within_rank_bounds(spark, tables):
    sql = f"""WITH {curated_history_cte()}
              SELECT sgg_code, year, list(deal_amount ORDER BY deal_amount) AS v
              FROM curated WHERE deal_amount IS NOT NULL GROUP BY ALL"""
    _, rows = duckdb_rows(sql, tables)
    values = {(r[0], r[1]): r[2] for r in rows}
    got = indicators.approx_price_quantiles(spark, tables).collect()
    assert {(r.sgg_code, r.year) for r in got} == values.keys()
    for r in got:
        v = values[(r.sgg_code, r.year)]
        n = len(v)
        assert r.trades == n
        tol = max(1.0, 0.01 * n)
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert x in v
            lo, hi = bisect.bisect_left(v, x), bisect.bisect_right(v, x) - 1
            target = q * n
            # x holds ranks lo..hi (from 0); either counting convention must be within tolerance
            assert lo - tol <= target <= hi + 1 + tol, (r, q)
