"""Operators over ranges of ordered rows, against plain Python, with one key that holds most
rows, repeated rows and NULL keys. All rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import random
import re

import pytest

from tablekit.operators.ordered import (exact_quantiles_by, forward_fill, ranked_values, sequence_in_group, with_running_totals,
                                        with_scores)
from tablekit.plans.machines import daily_sensor, maintenance_effect

HOT = 600  # rows of the hot key, of 700


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * HOT + [rng.choice(["a", "b", None]) for _ in range(100)]
    found = [(key, t, rng.choice([None, None, rng.randint(0, 9)])) for t, key in enumerate(keys)]
    rng.shuffle(found)
    return found


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, v long").repartition(6)


def by_key(rows):
    found = collections.defaultdict(list)
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        found[k].append((t, v))
    return found


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\))", df._jdf.queryExecution().executedPlan().toString())


def test_numbers_in_a_group_need_no_shuffle_by_key(table, rows):
    numbered = sequence_in_group(table, ["k"], ["t"])
    assert not [x for x in exchanges(numbered) if "k#" in x]
    expected = {t: i + 1 for group in by_key(rows).values() for i, (t, _) in enumerate(group)}
    assert {r.t: r.seq for r in numbered.collect()} == expected


def test_fill_crosses_ranges_but_not_keys(table, rows):
    filled = forward_fill(table, ["v"], ["t"], ["k"])
    assert not [x for x in exchanges(filled) if "k#" in x]
    expected = {}
    for group in by_key(rows).values():
        last = None
        for t, v in group:
            last = expected[t] = v if v is not None else last
    assert {r.t: r.v for r in filled.collect()} == expected


def test_running_totals(table, rows):
    found = {r.t: r.before for r in with_running_totals(table, ["t"], {"before": "v"}).collect()}
    total = 0
    for _, t, v in sorted(rows, key=lambda r: r[1]):
        assert found[t] == total
        total += v or 0


def test_ranks_and_quantiles_from_distinct_values(table, rows):
    values = collections.defaultdict(list)
    for k, _, v in rows:
        if v is not None:
            values[k].append(v)
    for r in ranked_values(table, "k", "v").collect():
        own = values[r.k]
        assert (r.n, r.below, r.total) == (own.count(r.v), sum(x < r.v for x in own), len(own))
    for r in exact_quantiles_by(table, "k", "v", [0.5], method="lower").collect():
        assert r.q0 == sorted(values[r.k])[(len(values[r.k]) + 1) // 2 - 1]


def test_equal_values_score_equally(table, rows):
    scored = with_scores(table, {"score": "v", "late": "t"}).collect()
    values = [v for *_, v in rows if v is not None]
    for r in scored:
        assert r.score == (None if r.v is None else 1 + 5 * sum(x < r.v for x in values) // len(values))
        assert r.late == 1 + 5 * r.t // len(rows)
    assert with_scores(table.where("false"), {"score": "v"}).count() == 0


def made_up_machines(rng):
    start = dt.datetime(2024, 1, 1)
    readings = [(rng.choice(["hot"] * 8 + ["a", "b"]), start + dt.timedelta(hours=rng.randint(0, 900)), rng.choice([None, "E1", "E2"]),
                 rng.choice([None, float("nan"), rng.random()])) for _ in range(500)]
    services = [(rng.choice(["hot", "a", "none"]), start + dt.timedelta(hours=rng.randint(-50, 950)), rng.choice(["check", "repair"])) for _ in range(40)]
    return readings + readings[:30], services + services[:5]


def test_maintenance_effect_counts_each_interval(spark):
    readings, services = made_up_machines(random.Random(8))
    services.append(("none", dt.datetime(2030, 1, 1), "late"))
    found = maintenance_effect(spark.createDataFrame([(*r[:3], 1) for r in readings], "machine_id string, date timestamp_ntz, alarms string, x int"),
                               spark.createDataFrame(services, "machine_id string, date timestamp_ntz, maintenance_type string"), days=3)
    assert not re.search("NestedLoop|Cartesian", found._jdf.queryExecution().executedPlan().toString())
    span = dt.timedelta(days=3)
    expected = {}
    for kind in {s[2] for s in services}:
        own = [s for s in services if s[2] == kind]
        before = [r for m, t, _ in own for r in readings if r[0] == m and t - span <= r[1] < t]
        after = [r for m, t, _ in own for r in readings if r[0] == m and t <= r[1] < t + span]
        counts = [(len(x), sum(r[2] is not None for r in x)) for x in (before, after)]
        expected[kind] = (len(own), *(v for n, a in counts for v in (n, a, a / n if n else None)))
    assert {r.maintenance_type: tuple(r)[1:] for r in found.collect()} == expected


def test_daily_sensor_has_no_gaps(spark):
    readings, _ = made_up_machines(random.Random(9))
    rows = [(m, t, 1, 1, 1.0, v, a) for m, t, a, v in readings if t.day % 3]  # days without readings
    df = spark.createDataFrame(rows, "machine_id string, date timestamp_ntz, num_treatments long, num_warnings long, "
                                     "hours_of_operation double, sensor_data double, alarms string")
    found = {(r.machine_id, r.day): (r.readings, r.sensor_value) for r in daily_sensor(df).collect()}
    days = collections.defaultdict(list)
    for m, t, *_, v, _a in rows:
        days[m, t.date()].append(v)
    expected = {}
    for machine in {m for m, _ in days}:
        own = sorted(d for m, d in days if m == machine)
        last = None
        for i in range((own[-1] - own[0]).days + 1):
            day = own[0] + dt.timedelta(days=i)
            values = [v for v in days.get((machine, day), []) if v is not None and v == v]
            last = sum(values) / len(values) if values else last
            expected[machine, day] = (len(days.get((machine, day), [])), last)
    assert found.keys() == expected.keys()
    assert all(found[k] == (n, pytest.approx(v)) for k, (n, v) in expected.items())
