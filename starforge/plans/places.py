"""Temperatures by place: the worldwide course, and the usual climate at each airport.

A place is a position with readings in the monthly city temperatures.  Both jobs
take a reading once however often its row was repeated, and leave out readings that
are no number or have no real date.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import text_number

EARTH_RADIUS_KM = 6371.0

# Cubes over the unit sphere have edges of 2^-10 (about 6 km) up to 2^2, where one holds it all.
_FINEST, _COARSEST = -10, 2


def readings(city_temperatures: DataFrame) -> DataFrame:
    """``(latitude, longitude, year, month, value)`` of each distinct usable row, positions as text."""
    day = F.when(F.regexp_like("dt", F.lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), F.try_to_date("dt", "yyyy-MM-dd"))
    rows = city_temperatures.distinct().select(
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        text_number("AverageTemperature").alias("value"),
    )
    return rows.where(F.col("year").isNotNull() & (F.abs("value") < math.inf))


# -- worldwide course -----------------------------------------------------------


def _year_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch of places as its share of the equations between years, place offsets eliminated.

    A place with n readings, n_y of them in year y, adds n_y to the diagonal, takes
    n_y * n_z / n from entry (y, z) and adds its departures from its own mean to the right side.
    """
    for batch in batches:
        for month, places in batch.groupby("month"):
            lengths = places["years"].str.len().to_numpy()
            years, column = np.unique(np.concatenate(places["years"].to_list()), return_inverse=True)
            row = np.repeat(np.arange(len(places)), lengths)
            count = np.zeros((len(places), len(years)))
            total = np.zeros_like(count)
            count[row, column] = np.concatenate(places["counts"].to_list())
            total[row, column] = np.concatenate(places["totals"].to_list())
            n = count.sum(axis=1, keepdims=True)
            weight = np.diag(count.sum(axis=0)) - count.T @ (count / n)
            right = (total - count * (total.sum(axis=1, keepdims=True) / n)).sum(axis=0)
            at, other = np.nonzero((weight != 0) | np.eye(len(years), dtype=bool))
            yield pd.DataFrame(
                {
                    "month": month,
                    "year": years[at],
                    "other_year": years[other],
                    "weight": weight[at, other],
                    "departure": np.where(at == other, right[at], 0.0),
                }
            )


def _solve_month(equations: pd.DataFrame) -> pd.DataFrame:
    """The anomalies of one calendar month: least squares, and the smallest of equal solutions.

    Years are linked when a place has readings in both.  Only the level of a group of linked
    years is free, so asking each group for a sum of zero gives the smallest solution.
    """
    years = np.unique(equations["year"])
    at, other = (np.searchsorted(years, equations[c]) for c in ("year", "other_year"))
    matrix = np.zeros((len(years), len(years)))
    matrix[at, other] = equations["weight"]
    right = np.zeros(len(years))
    np.add.at(right, at, equations["departure"])
    linked = (matrix != 0) | np.eye(len(years), dtype=bool)
    group = np.arange(len(years))
    while True:
        least = np.where(linked, group, len(years)).min(axis=1)
        if (least == group).all():
            break
        group = least
    same = group[:, None] == group
    scale = max(1.0, np.abs(matrix).max())
    anomaly = np.linalg.solve(matrix + same * (scale / same.sum(axis=1)), right)
    return pd.DataFrame({"year": years, "month": equations["month"].iloc[0], "anomaly": anomaly})


def world_temperature_course(city_temperatures: DataFrame) -> DataFrame:
    """``(year, month, anomaly, places, readings)``: how warm each month was worldwide.

    For each calendar month every reading is explained as an offset of its place plus an
    anomaly of its year, with the least sum of squared errors; so a place that joins late
    changes no level.  Years that no chain of places links each have their mean anomaly at zero.

    Places are reduced to counts and sums per year, then to equations between years, which
    Spark adds up: what is solved in one task grows with the calendar, not with the places.
    """
    cells = readings(city_temperatures).groupBy("latitude", "longitude", "month", "year").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    by_year = F.sort_array(F.collect_list(F.struct("year", "n", "total")))
    places = cells.groupBy("latitude", "longitude", "month").agg(by_year.alias("cells")).select(
        "month",
        F.col("cells.year").alias("years"),
        F.col("cells.n").alias("counts"),
        F.col("cells.total").alias("totals"),
    )
    equations = (
        places.mapInPandas(_year_equations, "month int, year int, other_year int, weight double, departure double")
        .groupBy("month", "year", "other_year")
        .agg(F.sum("weight").alias("weight"), F.sum("departure").alias("departure"))
    )
    anomalies = equations.groupBy("month").applyInPandas(_solve_month, "year int, month int, anomaly double")
    sizes = cells.groupBy("year", "month").agg(F.count("*").alias("places"), F.sum("n").alias("readings"))
    return anomalies.join(sizes, ["year", "month"]).select("year", "month", "anomaly", "places", "readings")


# -- nearest place ----------------------------------------------------------------


def degrees(c: Column | str, positive: str, negative: str, limit: int) -> Column:
    """``'57.05N'`` as 57.05 and ``'57.05S'`` as -57.05; NULL if unreadable or beyond ``limit``."""
    c = F.col(c) if isinstance(c, str) else c
    size = F.regexp_extract(c, rf"\A\s*([0-9]+\.?[0-9]*|\.[0-9]+)[{positive}{negative}]\s*\z", 1).try_cast("double")
    value = F.when(F.trim(c).endswith(negative), 0.0 - size).otherwise(size)
    return F.when(size <= limit, value)


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between two positions in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(level: Column, latitude: str, longitude: str) -> list[Column]:
    """The cube of edge 2^level around a position on the unit sphere."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(value / F.pow(F.lit(2.0), level)).alias(axis) for axis, value in axes.items()]


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest of ``places`` for every distinct position of ``points``.

    Both have ``latitude`` and ``longitude`` in degrees.  Returns the point's position,
    ``place_latitude``, ``place_longitude`` and ``distance_km``; of places equally far (to the
    millimetre) the one with the smaller latitude, then longitude, counts.

    The smallest cube round a point that holds a place bounds the distance by the cube's
    diagonal, which is shorter than two edges.  So the nearest place lies in one of the 27 cubes
    of double edge around the point, and only places in those are compared.
    """
    levels = F.explode(F.sequence(F.lit(_FINEST), F.lit(_COARSEST))).alias("level")
    keys = ["level", "x", "y", "z"]
    points = points.select("latitude", "longitude").distinct()
    in_cubes = places.select("latitude", "longitude").distinct().select("latitude", "longitude", levels).select(
        F.col("latitude").alias("place_latitude"),
        F.col("longitude").alias("place_longitude"),
        "level",
        *_cube(F.col("level"), "latitude", "longitude"),
    )
    occupied = in_cubes.select(*keys).distinct()
    around = points.select("latitude", "longitude", levels).select(
        "latitude", "longitude", "level", *_cube(F.col("level"), "latitude", "longitude")
    )
    # The coarsest cubes split the sphere into octants, so a point may find none of its own occupied.
    bounded = around.join(occupied, keys, "left_semi").groupBy("latitude", "longitude").agg(F.min("level").alias("found"))
    searched = points.join(bounded, ["latitude", "longitude"], "left").withColumn(
        "level", F.least(F.coalesce(F.col("found") + 1, F.lit(_COARSEST)), F.lit(_COARSEST))
    )
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    searched = searched.select("latitude", "longitude", "level", *_cube(F.col("level"), "latitude", "longitude"))
    for axis in "xyz":
        searched = searched.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step"))
    distance = great_circle_km(
        F.col("latitude"), F.col("longitude"), F.col("place_latitude"), F.col("place_longitude")
    )
    candidates = searched.join(in_cubes, keys).withColumn("distance_km", distance)
    best = F.min(F.struct(F.round("distance_km", 6), "place_latitude", "place_longitude", "distance_km"))
    return candidates.groupBy("latitude", "longitude").agg(best.alias("best")).select(
        "latitude", "longitude", "best.place_latitude", "best.place_longitude", "best.distance_km"
    )


def airport_climate(airports: DataFrame, city_temperatures: DataFrame) -> DataFrame:
    """The usual temperature of each calendar month at the place nearest to each airport.

    Returns ``(airport_id, month, place_latitude, place_longitude, distance_km,
    average_temperature)``.  Airports and places without a readable position are left out,
    and so are months in which the place has no readings.
    """
    usual = (
        readings(city_temperatures)
        .select(
            degrees("latitude", "N", "S", 90).alias("latitude"),
            degrees("longitude", "E", "W", 180).alias("longitude"),
            "month",
            "value",
        )
        .where("latitude is not null and longitude is not null")
        .groupBy("latitude", "longitude", "month")
        .agg(F.avg("value").alias("average_temperature"))
    )
    located = airports.select(
        "airport_id", F.col("latitude").cast("double"), F.col("longitude").cast("double")
    ).where("abs(latitude) <= 90 and abs(longitude) <= 180")
    nearest = nearest_places(located, usual)
    months = usual.withColumnsRenamed({"latitude": "place_latitude", "longitude": "place_longitude"})
    return (
        located.join(nearest, ["latitude", "longitude"])
        .join(months, ["place_latitude", "place_longitude"])
        .select("airport_id", "month", "place_latitude", "place_longitude", "distance_km", "average_temperature")
    )
