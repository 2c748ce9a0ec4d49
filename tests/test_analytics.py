"""Day-level statistics against brute-force computations on the collected rows."""

from __future__ import annotations

import logging
from collections import defaultdict

import numpy as np

from incident_lake import jobs
from incident_lake.plans import analytics


def _days(spark, d):
    silver_c = jobs.silver_collisions(spark, d).where("date >= date'2020-01-01'").select("date").collect()
    w = jobs.silver_weather(spark, d).collect()
    h = jobs.silver_holidays(spark, d).collect()
    counts = defaultdict(int)
    for r in silver_c:
        counts[r["date"]] += 1
    flags = defaultdict(lambda: {"has_snow": False, "has_rain": False, "is_foggy": False})
    for r in w:
        for k in ("has_snow", "has_rain", "is_foggy"):
            flags[r["date"]][k] |= bool(r[k])
    high = defaultdict(bool)
    for r in h:
        if r["date"] is not None and r["types"] and ({"Public", "Bank"} & set(r["types"])):
            high[r["date"]] = True
    return counts, flags, high


def test_quantiles_within_rank_tolerance(spark, small_dir):
    logging.disable(logging.WARNING)
    counts, flags, _ = _days(spark, small_dir)
    by_cond = defaultdict(list)
    for day, n in counts.items():
        f = flags[day]
        cond = "Snow" if f["has_snow"] else "Rain" if f["has_rain"] else "Fog" if f["is_foggy"] else "Clear"
        by_cond[cond].append(n)
    rows = {r["weather_condition"]: r for r in jobs.daily_crash_quantiles(spark, small_dir).collect()}
    assert rows.keys() == by_cond.keys()
    for cond, values in by_cond.items():
        values.sort()
        r = rows[cond]
        assert r["days"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i for i, v in enumerate(values) if v == r[col]]
            target = q * len(values)
            assert ranks and min(abs(i - target) for i in ranks + [ranks[-1] + 1]) <= max(1, 0.01 * len(values))


def test_regression_matches_numpy(spark, small_dir):
    logging.disable(logging.WARNING)
    counts, flags, high = _days(spark, small_dir)
    days = sorted(counts)
    X = np.array(
        [
            [
                1.0,
                float(d.isoweekday() >= 6),
                float(flags[d]["has_rain"]),
                float(flags[d]["has_snow"]),
                float(flags[d]["is_foggy"]),
                float(high[d]),
            ]
            for d in days
        ]
    )
    y = np.array([float(counts[d]) for d in days])
    keep = [0] + [j for j in range(1, 6) if X[:, j].min() != X[:, j].max()]
    beta = np.zeros(6)
    beta[keep] = np.linalg.lstsq(X[:, keep], y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in jobs.weather_holiday_regression(spark, small_dir).collect()}
    names = ["intercept", *analytics.FEATURES]
    assert list(got) == names
    for name, b in zip(names, beta):
        assert abs(got[name] - b) < 1e-6 * max(1.0, abs(b))


def test_constant_feature_gets_zero(spark):
    obs = spark.createDataFrame(
        [(float(i % 5 + 1), float(i % 2), 0.0, 0.0, 0.0, 0.0) for i in range(20)],
        "y double, is_weekend double, has_rain double, has_snow double, is_foggy double, high_impact_holiday double",
    )
    rows = dict(analytics.solve_least_squares(analytics.normal_equation_sums(obs).first().asDict()))
    assert rows["has_rain"] == 0.0 and rows["high_impact_holiday"] == 0.0
    assert rows["is_weekend"] != 0.0
