"""Dense ids, lookups and the dimension builders on built rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.keys import assign_dense_ids
from starforge.operators.lookups import decode_labels, lookup_ids
from starforge.operators.records import latest_rows


def test_dense_ids_match_a_global_row_number(spark):
    rows = [(f"k{i % 97:03d}", None if i % 7 == 0 else i % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "a string, b int").distinct()
    ids = assign_dense_ids(df.repartition(11), ["a", "b"], "id")
    expected = df.withColumn(
        "id",
        F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())),
    )
    got = {(r["a"], r["b"], r["id"]) for r in ids.collect()}
    want = {(r["a"], r["b"], r["id"]) for r in expected.collect()}
    assert got == want
    assert sorted(r[2] for r in got) == list(range(1, len(want) + 1))


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(str(i), i % 5) for i in range(500)], "a string, b int")
    one = {tuple(r) for r in assign_dense_ids(df.coalesce(1), ["a"], "id").collect()}
    many = {tuple(r) for r in assign_dense_ids(df.repartition(16), ["a"], "id").collect()}
    assert one == many


def test_dense_ids_order_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("B",), ("é",), ("a",), (None,)], "a string")
    got = [r["a"] for r in assign_dense_ids(df, ["a"], "id").orderBy("id").collect()]
    assert got == [None, "B", "a", "b", "é"]


def test_decode_keeps_unknown_codes_and_nulls(spark):
    df = spark.createDataFrame([("1",), ("7",), (None,)], "code string")
    labels = spark.createDataFrame([("1", "Air")], "code string, label string")
    got = [tuple(r) for r in decode_labels(df, "code", labels, "mode").orderBy("code").collect()]
    assert got == [(None, None), ("1", "Air"), ("7", "7")]


def test_null_safe_lookup(spark):
    facts = spark.createDataFrame([("G", None), ("G", "O"), (None, None)], "a string, b string")
    dim = spark.createDataFrame([("G", None, 1), ("G", "O", 2), (None, None, 3)], "a string, b string, id int")
    keys = [(F.col("a"), "a"), (F.col("b"), "b")]
    safe = {(r["a"], r["b"], r["id"]) for r in lookup_ids(facts, keys, dim, "id").collect()}
    assert safe == {("G", None, 1), ("G", "O", 2), (None, None, 3)}
    strict = {(r["a"], r["b"], r["id"]) for r in lookup_ids(facts, keys, dim, "id", null_safe=False).collect()}
    assert strict == {("G", None, None), ("G", "O", 2), (None, None, None)}


def test_latest_rows_breaks_ties_by_values(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2016, 1, 1), dt.datetime(2016, 2, 1)
    df = spark.createDataFrame(
        [(1.0, t1, 30.0), (1.0, t2, None), (1.0, t2, 40.0), (2.0, t1, 5.0)],
        "cicid double, ingested_at timestamp, i94bir double",
    )
    got = {r["cicid"]: r["i94bir"] for r in latest_rows(df, columns=["i94bir"]).collect()}
    assert got == {1.0: 40.0, 2.0: 5.0}


def test_demographic_counts_each_city_once(spark):
    from starforge.plans.dimensions import build_demographic

    cols = (
        "city string, state_code string, total_population string, male_population string, "
        "female_population string, number_of_veterans string, foreign_born string, "
        "median_age string, average_household_size string"
    )
    rows = [("X", "AA", "100", "40", "60", None, "5", "30.0", "2.5")] * 3 + [
        ("Y", "AA", "50", "n/a", "25", None, "1", "40.0", "3.5")
    ]
    df = spark.createDataFrame(rows, cols)
    got = build_demographic(df).first()
    assert (got.total_population, got.male_population, got.number_of_veterans) == (150, 40, None)
    assert abs(got.median_age - 35.0) < 1e-6
    assert build_demographic(df, city_key=None).first().total_population == 350


def test_airport_regions_only_for_the_home_country(spark):
    from starforge.plans.dimensions import build_airports

    airports = spark.createDataFrame(
        [
            ("A1", "small_airport", "a", "NA", "US", "US-WA", None, None, None, "1, 2", "10"),
            ("A2", "small_airport", "b", "OC", "AU", "AU-WA", None, None, None, "3", None),
            ("A3", "heliport", "c", "NA", "US", "US-WA", None, None, None, None, None),
            ("A4", "large_airport", "d", "NA", "ZZ", "ZZ", None, None, None, None, None),
            ("A1", "small_airport", "a", "NA", "US", "US-WA", None, None, None, "1, 2", "10"),
        ],
        "ident string, type string, name string, continent string, iso_country string, "
        "iso_region string, municipality string, iata_code string, local_code string, "
        "coordinates string, elevation_ft string",
    )
    pages = spark.createDataFrame(
        [
            (1, "s", "<table><tr><th>State</th><th>Alpha code</th></tr><tr><td>Washington</td><td>WA</td></tr></table>"),
            (2, "c", "<table></table><table><tr><th>COUNTRY</th><th>ISO CODES</th></tr><tr><td>Home</td><td>US / USA</td></tr></table>"),
            (3, "k", "<table><tr><th>Code</th><th>Continent name</th></tr><tr><td>NA</td><td>North America</td></tr></table>"),
        ],
        "page_id bigint, url string, html string",
    ).withColumn("fetched_at", F.current_timestamp())
    from starforge.sources.code_lists import CodeListPages

    src = CodeListPages(countries_url="c", states_url="s", continents_url="k")
    got = {r.airport_id: r for r in build_airports(airports, pages, src).collect()}
    assert set(got) == {"A1", "A2", "A4"}
    assert (got["A1"].region, got["A1"].country, got["A1"].continent, got["A1"].airport_type) == (
        "Washington", "Home", "North America", "small")
    assert (got["A1"].longitude, got["A1"].latitude, got["A1"].elevation_ft) == (1.0, 2.0, 10.0)
    assert (got["A2"].region, got["A2"].region_code, got["A2"].longitude, got["A2"].latitude) == (None, "WA", 3.0, None)
    assert (got["A4"].country_code, got["A4"].country, got["A4"].region_code) == ("ZZ", None, "")
    loose = {r.airport_id: r.region for r in build_airports(airports, pages, src, home_country=None).collect()}
    assert loose["A2"] == "Washington"


def test_ids_do_not_depend_on_the_partitions(spark):
    rows = [(f"k{i % 31}", None if i % 5 == 0 else str(i % 7)) for i in range(600)]
    df = spark.createDataFrame(rows, "a string, b string").distinct()
    ids = {tuple(r) for r in assign_dense_ids(df, ["a", "b"], "id").collect()}
    assert ids == {tuple(r) for r in assign_dense_ids(df.repartition(5), ["a", "b"], "id").collect()}
    ordered = sorted(df.collect(), key=lambda r: (r.a, r.b is not None, r.b))
    assert ids == {(r.a, r.b, i + 1) for i, r in enumerate(ordered)}
