"""Completeness, versions, secondary crashes, street names and day-wise gold, against plain statements of their rules."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from frames import holidays, weather
from incident_lake.plans import deliveries, gold, increments, secondary, silver, streets
from incident_lake.schemas import GOLD_DAILY_STATS
from incident_lake.settings import METRICS
from incident_lake.sources.parquet import read_partitioned
from test_places_and_arrivals import lines

DAY = dt.date(2024, 1, 1)


def delivered(spark, rows):
    """Made-up deliveries from (arrival_id, collision_id, crash day or None, days until received, injured)."""
    full = []
    for arrival, collision, day, delay, injured in rows:
        date = None if day is None else f"{day:%m/%d/%Y}"
        received = dt.datetime.combine((day or DAY) + dt.timedelta(delay), dt.time(6))
        full.append((arrival, received, collision, date, "1:00", None, "1", *[injured] * len(METRICS), None))
    columns = "arrival_id long, received_at timestamp_ntz, collision_id long, crash_date string, crash_time string, borough string, "
    columns += "zip_code string, " + ", ".join(f"{m} string" for m in METRICS) + ", contributing_factor_vehicle_1 string"
    return spark.createDataFrame(full, columns)


def test_completeness_equals_its_definition(spark):
    rng = random.Random(6)
    today = DAY + dt.timedelta(60)
    rows, crashes = [], []
    for i in range(900):
        age, delay = rng.randrange(60), rng.choice([1, 1, 1, 2, 3, 7, 30, 45])
        if delay <= age or age == 0:
            delay = min(delay, age)
            crashes.append((age, delay))
            rows.append((i, i, today - dt.timedelta(age), delay, "0"))
    rows += [(5000, rows[0][1], DAY, 60, "1"), (5001, 9999, dt.date(2019, 5, 1), 9, "0"), (5002, 9998, None, 0, "0")]
    found = {r.date: r for r in deliveries.gold_completeness(delivered(spark, rows)).collect()}
    delays = sorted({d for _, d in crashes})
    hazard = {k: sum(d == k for _, d in crashes) / sum(d <= k <= a for a, d in crashes) for k in delays}
    received = Counter(a for a, _ in crashes if a < delays[-1])
    assert {(today - d).days for d in found} == set(received)
    for age, n in received.items():
        r = found[today - dt.timedelta(age)]
        share = math.prod(1 - hazard[k] for k in delays if k > age)
        assert r.crashes_received == n and r.share_received == pytest.approx(share)
        assert r.crashes_expected == (pytest.approx(n / share) if share else None)


def test_estimate_is_closer_than_the_raw_count(spark):
    rng = random.Random(8)
    rows = [(i, i, DAY + dt.timedelta(rng.randrange(200)), rng.choice([1, 1, 1, 10, 20, 40]), "0") for i in range(20_000)]
    cut = DAY + dt.timedelta(200)
    final = Counter(r[2] for r in rows)
    known = [r for r in rows if r[2] + dt.timedelta(r[3]) <= cut]
    found = deliveries.gold_completeness(delivered(spark, known)).where("date < '2024-07-18'").collect()
    raw = sum(abs(r.crashes_received - final[r.date]) for r in found)
    assert len(found) > 30 and sum(abs(r.crashes_expected - final[r.date]) for r in found) < raw / 2


def test_versions_follow_changes(spark):
    rows = [(1, 7, DAY, 1, "0"), (2, 7, DAY, 2, "0"), (3, 7, DAY, 5, "1"), (4, 7, DAY, 9, "0"), (5, 8, None, 1, None), (6, 8, None, 2, None)]
    found = deliveries.collision_history(delivered(spark, rows).repartition(3)).collect()
    got = sorted((r.collision_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r[METRICS[0]]) for r in found)
    assert got == [(7, 1, 2, 6, "0"), (7, 2, 6, 10, "1"), (7, 3, 10, None, "0"), (8, 1, 2, None, None)]


def metres(a, b):
    (p, q), (r, s) = ([math.radians(float(x)) for x in c] for c in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_secondary_crashes_equal_all_pairs(spark):
    rng = random.Random(1)
    rows, known = [], []
    # A city, the date line and a pole; times lie around midnight.
    for i in range(900):
        lat, lon = rng.choice([(40.7, -74.0), (10.0, 180.0), (89.999, 20.0)])
        lat, lon = lat + rng.uniform(-0.005, 0.0009), lon + rng.uniform(-0.005, 0.005)
        lon -= 360 * (lon > 180)
        when = dt.datetime(2024, 1, 1, 22) + dt.timedelta(minutes=rng.randrange(300))
        row = {"collision_id": i // 2 * (i % 7 > 0) + i * (i % 7 == 0), "crash_date": f"{when:%m/%d/%Y}", "crash_time": f"{when.hour}:{when:%M}"}
        rows.append(row | {"latitude": f"{lat:.6f}", "longitude": f"{lon:.6f}"})
        if (when.hour, when.minute) != (0, 0):
            known.append((row["collision_id"], when, (f"{lat:.6f}", f"{lon:.6f}")))
    rows += rows[:50]
    rows += [{"crash_date": "1/1/2024", "crash_time": t, "latitude": a, "longitude": "-74.0"} for t, a in (("x", "40.7"), ("22:10", "0.0"), ("22:10", "95"))]
    expected = defaultdict(dict)
    for later, t, p in known:
        for earlier, s, q in known:
            gap = (t - s).total_seconds() / 60
            if earlier != later and 1 <= gap <= 30 and metres(p, q) <= 300:
                expected[later][earlier] = min(gap, expected[later].get(earlier, 99))
    best = {i: min((m, e) for e, m in x.items()) for i, x in expected.items()}
    found = {r.collision_id: (r.earlier_crashes, (r.minutes_after, r.earlier_id)) for r in secondary.secondary_crashes(lines(spark, rows)).collect()}
    assert len(best) > 100 and found == {i: (len(expected[i]), best[i]) for i in best}


def slip(a, b):
    if [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"]:
        return False
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_street_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("AABE 4é", k=rng.randrange(1, 5))).strip() for _ in range(260)} - {""}
    names = {" ".join(n.upper().split()) for n in names}
    count = {n: rng.choice([1, 2, 9, 10, 20, 90, 100, 1000]) for n in sorted(names)} | {"42 STREET": 1, "43 STREET": 500}
    cells = [n for n, times in count.items() for _ in range(times)]
    rng.shuffle(cells)
    rows = [{"on_street_name": f" {a.lower()}  ", "cross_street_name": b} for a, b in zip(cells[::2], [*cells[1::2], " "])]
    merged = {}
    for name, n in count.items():
        near = [x for x in count if x != name and count[x] >= 10 * n and slip(name, x)]
        merged[name] = min(near, key=lambda x: (-count[x], x), default=None)
    expected = {}
    for name in count:
        last = name
        while merged[last]:
            last = merged[last]
        expected[name] = (count[name], last)
    found = {r.street_name: (r.occurrences, r.merged_name) for r in streets.merge_street_names(lines(spark, rows)).collect()}
    assert sum(a != b for a, (_, b) in expected.items()) > 50 and found == expected


def stored_files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) if "date=" in d for f in fs}


def test_only_touched_days_are_written_again(spark, tmp):
    day = lambda k: DAY + dt.timedelta(k)
    rows = [(i, i, day(i % 20), 1, "1") for i in range(200)]
    new = [(900, 900, day(3), 90, "2"), (901, 5, day(5), 91, "1"), (902, 902, day(40), 52, "0"), (903, 903, dt.date(2019, 1, 1), 9, "0")]
    context = holidays(spark, [(day(3), "A", ["Public"]), (day(3), "B", None)]), weather(spark, [(day(5), 3.0, 1.0, True, False, False)])
    old, late, every = (silver.standardize_collisions(delivered(spark, x)) for x in (rows, new, rows + new))
    increments.store_days(gold.daily_stats(old, *context), tmp)
    before = stored_files(tmp)
    for _ in range(2):
        increments.refresh_days(late, every, *context, tmp)
        stored = read_partitioned(spark, tmp, GOLD_DAILY_STATS)
        full = gold.daily_stats(every, *context).select(stored.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, full.collect()))
        kept = {f: t for f, t in before.items() if not any(f"date={day(k)}" in f for k in (3, 5, 40))}
        after = stored_files(tmp)
        assert len(kept) > 15 and all(after.get(f) == t for f, t in kept.items())
