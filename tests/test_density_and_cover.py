"""Density clusters and the choice of rectangles against plain versions on small data."""

from __future__ import annotations

import random
from math import hypot

import numpy as np

from geoheat.plans import density
from geoheat.plans.coverage import zone_cover_selection
from geoheat.plans.density import pickup_density_clusters


def _points(seed, n):
    """Points along two curved streets, at a busy stand, and scattered."""
    rng = random.Random(seed)
    streets = [(-73.99 + i * 0.00015, 40.75 + 0.004 * (i % 80 > 40) + (i * 0.00015) ** 2 * 20) for i in range(160)]
    found = [(-73.95, 40.80)] * (n // 10)
    for _ in range(n):
        lon, lat = rng.choice(streets)
        found.append((lon + rng.gauss(0, 0.0006), lat + rng.gauss(0, 0.0006)))
    found += [(rng.uniform(-74.0, -73.94), rng.uniform(40.74, 40.81)) for _ in range(n // 4)]
    return [(round(x, 6), round(y, 6)) for x, y in found]


def _plain_clusters(points, reach, one_in):
    near = lambda a, b: round(hypot(a[0] - b[0], a[1] - b[1]), 9)
    core = sorted({p for p in points if sum(near(p, q) <= reach for q in points) * one_in >= len(points)})
    label = {}
    for start in core:
        stack = [start] if start not in label else []
        while stack:
            p = stack.pop()
            if p not in label:
                label[p] = start
                stack += [q for q in core if q not in label and near(p, q) <= reach]
    members = {}
    for p in points:
        if p in label:
            members.setdefault(label[p], []).append(p)
        elif options := [(near(p, q), q) for q in core if near(p, q) <= reach]:
            members.setdefault(label[min(options)[1]], []).append(p)
    return sorted((*first, sum(p in label for p in ps), len(ps), min(p[0] for p in ps), min(p[1] for p in ps),
                   max(p[0] for p in ps), max(p[1] for p in ps)) for first, ps in members.items())


def test_density_clusters_equal_plain_version(spark, make_trips):
    points = _points(1, 500)
    trips = make_trips([f"({x:.6f},{y:.6f})" for x, y in points] + ["(abc,1)", None, "(0.0,0.0)"])
    for one_in in (15, 40):
        want = _plain_clusters(points, 0.002, one_in)
        assert len(want) > 1
        assert sorted(map(tuple, pickup_density_clusters(trips, one_in=one_in).collect())) == want
    assert pickup_density_clusters(trips.limit(0)).collect() == []


def test_few_of_all_pairs_of_pickups_are_compared(monkeypatch):
    rng, compared, pairs = np.random.default_rng(4), [], density._pairs

    def counted(starts, ends):
        compared.append(np.maximum(ends - starts, 0).sum())
        return pairs(starts, ends)
    monkeypatch.setattr(density, "_pairs", counted)
    x, y = rng.random((2, 3000)).round(3) * 0.006
    lon, lat = rng.random((2, 3000)).round(3) * 0.006 + [[0], [0.001]]
    n = rng.integers(1, 5, 3000)
    distance = np.hypot(x[:, None] - lon, y[:, None] - lat).round(9)
    assert (density._weight_near(x, y, lon, lat, n, 0.002) == (distance <= 0.002) @ n).all()
    for reach in (0.002, 0.0001):
        found, closest = density._closest(x, y, lon, lat, reach)
        assert (found == np.flatnonzero(distance.min(axis=1) <= reach)).all()
        want = [min(zip(distance[i], lon, lat, strict=True)) for i in found[:200]]
        assert want == [(distance[i, j], lon[j], lat[j]) for i, j in zip(found[:200], closest, strict=False)]
    assert sum(compared) < distance.size / 10
    assert len(density._closest(x, y + 1, lon, lat, 0.002)[0]) == 0


def test_chosen_rectangles_equal_plain_greedy_choice(make_trips, make_zones):
    rng, points = random.Random(2), _points(3, 300)
    zones = []
    for _ in range(60):
        x, y = rng.uniform(-74.0, -73.95), rng.uniform(40.74, 40.80)
        zones.append(f"{x:.6f},{y:.6f},{x + rng.uniform(0, 0.025):.6f},{y + rng.uniform(0, 0.02):.6f}")
    bounds = {z: tuple(map(float, z.split(","))) for z in zones}
    small = {z for z, (a, b, c, d) in bounds.items() if round(c - a, 9) <= 0.02 and round(d - b, 9) <= 0.02}
    holds = lambda z, p: bounds[z][0] <= p[0] <= bounds[z][2] and bounds[z][1] <= p[1] <= bounds[z][3]
    want, left = [], points
    while len(want) < 50:
        gain, zone = min((-sum(holds(z, p) for p in left), z) for z in small)
        if not gain:
            break
        left = [p for p in left if not holds(zone, p)]
        want.append((len(want) + 1, zone, -gain, len(points) - len(left)))
    trips = make_trips([f"({x:.6f},{y:.6f})" for x, y in points] + ["(abc,1)", None])
    table = make_zones([*zones, zones[0], "1,2,3", None])
    assert sorted(map(tuple, zone_cover_selection(trips, table).collect())) == want
    assert zone_cover_selection(trips.limit(0), table).collect() == []
