"""Approximate reports checked against exact values within their stated error."""

import math

import oracle
from compwatch.plans import etl_queries as E
from compwatch.plans import monitoring_queries as MO


def _rank_ok(values: list[float], x: float, phi: float, tol: float) -> bool:
    """x is a value whose rank (any rank among equals) is within tol*n of phi*n."""
    n = len(values)
    lo = sum(v < x for v in values) + 1
    hi = sum(v <= x for v in values)
    return x in values and lo - tol * n <= phi * n + 1e-9 and hi + tol * n >= phi * n - 1e-9


def test_sensor_quantiles_within_rank_error(spark, sf001):
    con = oracle.duck(sf001)
    exact = {}
    for unit, t in con.execute("SELECT unit_id, temperature FROM readings WHERE unit_id IS NOT NULL "
                               "AND temperature IS NOT NULL AND NOT isnan(temperature)").fetchall():
        exact.setdefault(unit, []).append(t)
    got = MO.sensor_quantiles_approx(spark, sf001).collect()
    assert {r.unit_id for r in got} == set(exact)
    for r in got:
        vals = exact[r.unit_id]
        assert r.n == len(vals)
        for phi, x in ((0.05, r.q05), (0.5, r.q50), (0.95, r.q95)):
            # Below 50 values no rank may lie within 0.01 n of phi n; the
            # nearest rank (within half a rank) is the best any answer can do.
            assert _rank_ok(vals, x, phi, max(0.01, 0.5 / len(vals)))
            assert min(vals) <= x <= max(vals)


def test_quantiles_of_small_units_take_the_nearest_rank(spark, tmp_path):
    rows = [(unit, float(rank)) for unit in range(1, 121) for rank in range(1, unit + 1)]
    spark.createDataFrame(rows, "unit_id long, temperature double").write.parquet(f"{tmp_path}/readings.parquet")
    for r in MO.sensor_quantiles_approx(spark, str(tmp_path)).collect():
        for phi, x in ((0.05, r.q05), (0.5, r.q50), (0.95, r.q95)):
            assert r.n == r.unit_id and abs(max(1, phi * r.n) - x) <= 0.5 + 1e-9


def test_median_imputation_within_rank_error(spark, sf001):
    con = oracle.duck(sf001)
    got = {r.feature: r for r in MO.median_imputation_values(spark, sf001).collect()}
    for f in ("pressure", "temperature", "motor_current"):
        vals = [v for (v,) in con.execute(f"SELECT {f} FROM readings WHERE air_intake IN (0, 1) AND {f} IS NOT NULL "
                                          f"AND NOT isnan({f})").fetchall()]
        total = con.execute("SELECT count(*) FROM readings WHERE air_intake IN (0, 1)").fetchall()[0][0]
        assert got[f].non_missing == len(vals) and got[f].missing == total - len(vals)
        assert _rank_ok(vals, got[f].median, 0.5, 0.001)


def test_distinct_units_per_day_within_five_percent(spark, sf001):
    con = oracle.duck(sf001)
    sql = E.TYPED_RAW_SQL.replace("SELECT batch_id, line_no, ", "WITH t AS (SELECT ").replace(
        "FROM raw_readings\n", "FROM raw_readings)\n") + """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS rows, count(DISTINCT unit) AS units
FROM t WHERE timestamp IS NOT NULL GROUP BY 1"""
    exact = {d: (n, u) for d, n, u in con.execute(sql).fetchall()}
    got = {r.day: r for r in E.distinct_units_per_day_approx(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for d, (n, u) in exact.items():
        assert got[d].rows == n
        assert abs(got[d].units_approx - u) <= math.floor(0.05 * u + 0.5) and got[d].units_approx <= n
