"""Return correlations and cap-weighted indexes against plain walks over the same trades."""

from collections import defaultdict
from datetime import UTC
from itertools import combinations

import numpy as np
import pytest

from tickwise.plans import batch, inputs, reports

ORDER = ["timestamp", "topic", "partition", "offset"]


@pytest.fixture(scope="module")
def trades(spark, small_dir):
    rows = inputs.valid(spark, small_dir).where("price > 0").select(*ORDER, "symbol", "price").orderBy(*ORDER)
    return [(r.timestamp.astimezone(UTC), r.symbol, r.price) for r in rows.collect()]


def test_return_correlation_equals_a_walk(spark, small_dir, trades):
    points = defaultdict(dict)
    for time, symbol, price in trades:
        points[time.replace(minute=0, second=0, microsecond=0)][symbol] = int(price * 100)
    prices, returns = {}, defaultdict(dict)
    for n, point in enumerate(sorted(points)):
        now = prices | points[point]
        for symbol in prices:
            returns[symbol][n] = now[symbol] / prices[symbol] - 1
        prices = now
    expected = {}
    for a, b in combinations(sorted(returns), 2):
        both = sorted(returns[a].keys() & returns[b].keys())
        if len(both) >= 2:
            x, y = ([returns[s][n] for n in both] for s in (a, b))
            varies = len(set(x)) > 1 and len(set(y)) > 1
            expected[a, b] = (len(both), np.corrcoef(x, y)[0, 1] if varies else None)
    got = {(r.symbol_a, r.symbol_b): (r.n, r.correlation) for r in reports.return_correlation(spark, small_dir).collect()}
    assert expected and got.keys() == expected.keys()
    for pair, (n, value) in expected.items():
        assert got[pair] == (n, value if value is None else pytest.approx(value, abs=1e-9))


def test_cap_weighted_index_equals_a_walk(spark, small_dir, trades):
    counts = inputs.shares(spark, small_dir).orderBy(*ORDER).collect()
    members, base = defaultdict(list), {}
    for r in batch.index_constituents(spark, small_dir).collect():
        members[r.index_name].append(r.symbol)
        base[r.index_name] = r.base_value
    expected, level, before = {}, dict(base), {}
    for day in sorted({time.date() for time, _, _ in trades}):
        close = {s: p for time, s, p in trades if time.date() <= day}
        shares = {r.symbol: r.shares for r in counts if r.timestamp.astimezone(UTC).date() <= day}
        now = {s: (p, shares[s]) for s, p in close.items() if (shares.get(s) or 0) > 0}
        for index, symbols in members.items():
            held = [s for s in symbols if s in before]
            if held:
                level[index] *= float(sum(close[s] * before[s][1] for s in held) / sum(before[s][0] * before[s][1] for s in held))
            caps = [now[s][0] * now[s][1] for s in symbols if s in now]
            cap = float(sum(caps)) if caps else None
            expected[index, day] = [level[index], len(held), cap, cap / level[index] if caps and level[index] else None]
        before = now
    got = {(r.index_name, r.day): list(r)[2:] for r in reports.cap_weighted_index(spark, small_dir).collect()}
    assert expected and got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == [v if v is None else pytest.approx(v) for v in row], key
