"""Temperatures by place, against plain least squares and a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from starforge.plans.places import airport_climate, nearest_places, world_temperature_course

READING = "dt string, AverageTemperature string, City string, Latitude string, Longitude string"


def _course(spark, rows):
    return {(r.year, r.month): r[2:] for r in world_temperature_course(spark.createDataFrame(rows, READING)).collect()}


def test_course_is_the_smallest_least_squares_solution(spark):
    draw = random.Random(3)
    # Two groups of places that share no year, so that the level between them is free.
    spans = [(1900, 1910), (1905, 1920), (1918, 1925), (1950, 1953), (1952, 1960)]
    rows = [
        (f"{year}-{month:02}-01", f"{draw.gauss(10 * p, 3):.3f}", draw.choice(["A", None]), f"{p}.00N", "1.00E")
        for p, span in enumerate(spans)
        for year in range(*span)
        for month in (1, 7)
        for _ in range(draw.randint(0, 2))
    ]
    rows = list(dict.fromkeys(rows)) + [("1970-01-01", "5", "alone", "70.00N", "1.00E")]
    noise = [("1901-02-30", "1", "A", "0.00N", "1.00E"), ("1901-01-01", "NaN", "A", "0.00N", "1.00E"), ("1901-01-01", None, "A", "0.00N", "1.00E")]
    found = _course(spark, rows + rows[:9] + noise)
    for month in (1, 7):
        own = [(int(dt[:4]), float(t), lat) for dt, t, _, lat, _ in rows if int(dt[5:7]) == month]
        years, places = (sorted({r[i] for r in own}) for i in (0, 2))
        offsets = np.array([[lat == p for p in places] for _, _, lat in own], float)
        by_year = np.array([[year == y for y in years] for year, _, _ in own], float)
        # Taking the place means out first leaves the anomalies alone to be least.
        without = np.eye(len(own)) - offsets @ np.linalg.pinv(offsets)
        expected = np.linalg.pinv(without @ by_year) @ without @ np.array([r[1] for r in own])
        assert len([k for k in found if k[1] == month]) == len(years)
        for year, anomaly in zip(years, expected):
            of_year = [r for r in own if r[0] == year]
            assert found[year, month] == (pytest.approx(anomaly, abs=1e-6), len({r[2] for r in of_year}), len(of_year))


def test_a_warmer_thermometer_changes_no_anomaly(spark):
    rows = [(f"{1900 + y}-01-01", str(y % 4 + p), "A", f"{p}.00N", "1.00E") for p in range(4) for y in range(p, 9 + p)]
    shifted = [(d, str(float(t) + 40) if lat == "2.00N" else t, c, lat, lon) for d, t, c, lat, lon in rows]
    before, after = _course(spark, rows), _course(spark, shifted)
    assert before.keys() == after.keys() and all(before[k][0] == pytest.approx(after[k][0], abs=1e-6) for k in before)


def _km(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x] for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


@pytest.mark.parametrize("count", [1, 2, 300])
def test_nearest_places_match_a_search_of_all_pairs(spark, count):
    draw = random.Random(count)
    anywhere = lambda: (round(math.degrees(math.asin(draw.uniform(-1, 1))), 2), round(draw.uniform(-180, 180), 2))
    places = [anywhere() for _ in range(count)] + [(50 + i / 100, 8.0) for i in range(count // 3)]
    points = [anywhere() for _ in range(150)] + [(90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), places[0]]
    position = "latitude double, longitude double"
    found = nearest_places(spark.createDataFrame(points + points[:5], position), spark.createDataFrame(places * 2, position))
    found = {(r.latitude, r.longitude): r[2:] for r in found.collect()}
    assert len(found) == len(set(points))
    for point in points:
        distance, place = min((round(_km(point, p), 6), p) for p in places)
        assert found[point] == (*place, pytest.approx(distance, abs=1e-5))


def test_airports_take_the_months_of_their_place(spark):
    rows = [("1900-01-01", "1", "A", "10.00N", "20.00W"), ("1901-01-01", "4", "A", "10.00N", "20.00W"), ("1900-02-01", "9", "A", "10.00N", "20.00W")]
    rows += rows[:1] + [("1900-03-01", "7", "B", "10.00S", "20.00W"), ("1900-01-01", "50", "C", "91.00N", "20.00W"), ("1900-01-01", "50", "C", "north", "20.00W")]
    airports = [("UP", 9.0, -20.0), ("MID", 0.0, -20.0), ("NONE", None, 1.0), ("FAR", 95.0, 1.0)]
    table = spark.createDataFrame(airports, "airport_id string, latitude float, longitude float")
    found = airport_climate(table, spark.createDataFrame(rows, READING)).collect()
    assert {(r.airport_id, r.month, r.place_latitude, r.average_temperature) for r in found} == {
        ("UP", 1, 10.0, 2.5), ("UP", 2, 10.0, 9.0), ("MID", 3, -10.0, 7.0)
    }
    assert len(found) == 3
    assert airport_climate(table, spark.createDataFrame([], READING)).collect() == []
