"""Properties on random small panels built here: series keep the total, the
diagnostics equal a plain-Python computation, and nothing depends on row
order or partition count."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelcast.operators import diagnostics as diag
from panelcast.operators import series as ser

ROWS = st.lists(
    st.tuples(st.sampled_from(["e1", "e2", "e3"]), st.sampled_from(["a", "b", "B", None]),
              st.integers(min_value=1990, max_value=1999),
              st.integers(min_value=-50, max_value=1000).map(float)),
    min_size=1, max_size=40)


def _brute_diagnostics(values):
    n = len(values)
    mean = sum(values) / n
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
    d = [values[i] - values[i - 1] for i in range(1, n)]
    prev = values[:-1]
    growth = [d[i] / max(prev[i], 1e-8) for i in range(len(d))]
    changes = sum(1 for i in range(1, len(d)) if (d[i] > 0) - (d[i] < 0) != (d[i - 1] > 0) - (d[i - 1] < 0))
    corr = None
    if n > 2:
        x, y = prev, values[1:]
        mx, my = sum(x) / len(x), sum(y) / len(y)
        sx = math.sqrt(sum((a - mx) ** 2 for a in x) / len(x))
        sy = math.sqrt(sum((b - my) ** 2 for b in y) / len(y))
        if sx > 0 and sy > 0:
            corr = sum((a - mx) * (b - my) for a, b in zip(x, y)) / len(x) / (sx * sy)
    return (mean, std, std / max(mean, 1e-8), sum(map(abs, d)) / len(d) if d else 0.0,
            100 * sum(map(abs, growth)) / len(growth) if growth else 0.0, corr, changes)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_series_and_diagnostics_match_brute_force(spark, rows):
    obs = spark.createDataFrame(rows, "entity string, category string, period int, value double")
    series = ser.category_series(obs)
    kept = [r for r in rows if r[1] is not None]
    assert math.isclose(sum(r.value for r in series.collect()), sum(r[3] for r in kept), abs_tol=1e-6)
    by_cat = {}
    for _, c, p, v in kept:
        by_cat.setdefault(c, {}).setdefault(p, 0.0)
        by_cat[c][p] += v
    got = {r.category: r for r in diag.series_diagnostics(series.repartition(3), order=False).collect()}
    assert set(got) == set(by_cat)
    for c, per in by_cat.items():
        want = _brute_diagnostics([per[p] for p in sorted(per)])
        have = [got[c][k] for k in diag.DIAGNOSTIC_COLUMNS]
        assert all(_close(h, w) for h, w in zip(have, want)), (c, have, want)
    shuffled = spark.createDataFrame(list(reversed(rows)), obs.schema).coalesce(1)
    again = {r.category: r for r in diag.series_diagnostics(ser.category_series(shuffled), order=False).collect()}
    for c in got:
        assert all(_close(got[c][k], again[c][k]) for k in diag.DIAGNOSTIC_COLUMNS)
