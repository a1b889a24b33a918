"""Codebook revisions and the airports of ports, on small made-up codebooks."""

from __future__ import annotations

import datetime as dt

from starforge.plans.ports import port_airports
from starforge.plans.records import decode_records
from starforge.plans.revisions import codebook_changes, labels_as_of_landing
from starforge.sources.codebook import extract_codebook_entries
from starforge.sources.tables import arrivals, read_table

OLD = "/* I94CIT & I94RES - c */\n 101 = 'OLDLAND'\n 102 = 'SAME'\n 103 = 'GONE'\n\n/* I94PORT - p */\n 'AB' = 'Here'\n\n/* LIST - l */\n 1 = 'x'\n"
NEW = "/* I94CIT & I94RES - c */\n 101 = 'NEWLAND'\n 102 = 'SAME'\n 104 = 'COME'\n\n/* I94PORT - p */\n 'AB' = 'here'\n\n/* LIST - l */\n 1 = 'y'\n"
BOOKS = "codebook_id bigint, revised_on date, text string"


def test_changes_between_the_two_latest_revisions(spark):
    day = dt.date(2016, 1, 1)
    books = [(1, day - dt.timedelta(9), "/* I94CIT - c */\n 999 = 'FIRST'\n"), (3, day, NEW), (2, day, OLD)]
    records = [(1.0, 101.0, 101.0, "AB"), (1.0, 101.0, 102.0, "AB "), (2.0, 101.7, 103.0, "ab"), (3.0, None, 104.0, None)]
    got = codebook_changes(
        spark.createDataFrame(books, BOOKS), spark.createDataFrame(records, "cicid double, i94cit double, i94res double, i94port string")
    )
    assert {tuple(r) for r in got.collect()} == {
        ("I94CIT", "101", "relabelled", "OLDLAND", "NEWLAND", 2), ("I94RES", "101", "relabelled", "OLDLAND", "NEWLAND", 1),
        ("I94CIT", "103", "removed", "GONE", None, 0), ("I94RES", "103", "removed", "GONE", None, 1),
        ("I94CIT", "104", "added", None, "COME", 0), ("I94RES", "104", "added", None, "COME", 1),
        ("I94PORT", "AB", "relabelled", "Here", "here", 1), ("LIST", "1", "relabelled", "x", "y", None),
    }
    alone = codebook_changes(spark.createDataFrame([(2, day, OLD)], BOOKS), spark.createDataFrame(records, "cicid double, a double, b double, c string"))
    assert {(r.change, r.arrivals) for r in alone.collect()} == {("added", None)} and alone.count() == 8


def test_labels_follow_the_revision_in_force(spark, sf0001):
    """Records get what decoding with their codebook alone gives, and their own codes before the first."""
    records = arrivals(spark, sf0001)
    texts = [r.text for r in read_table(spark, sf0001, "codebook_texts").orderBy("codebook_id").collect()]
    days = [dt.date(2016, 3, 1), dt.date(2016, 8, 1)]
    books = spark.createDataFrame([(1, days[0], OLD), (2, days[0], texts[0]), (3, days[1], texts[-1])], BOOKS)
    labels = ["cicid", "birth_country", "residence_country", "port", "mode", "visa_category", "state"]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = labels_as_of_landing(records, books).select("codebook_id", *labels).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = []
    for book, period in ((None, "ingested_at < '2016-03-01'"), (2, "ingested_at >= '2016-03-01' and ingested_at < '2016-08-01'"), (3, "ingested_at >= '2016-08-01'")):
        entries = extract_codebook_entries(books.where(f"codebook_id = {book or 0}"))
        part = [(book, *r) for r in decode_records(records.where(period), entries).select(*labels).collect()]
        assert part
        expected += part
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_ports_and_the_airports_of_their_cities(spark):
    ports = [("LIT", "LITTLE ROCK, AR (BPS)"), ("TWO", "Little  Rock , ar"), ("WAS", "WASHINGTON, D.C., DC"), ("NIL", "NOWHERE, XX"), ("ONE", "NO COMMA"), ("END", "CITY,")]
    airports = [
        ("K1", "One", "small", " little rock", "AR", "US"), ("K2", "Two", "large", "Little Rock", "AR", "US"), ("C1", "Far", "small", "Little Rock", "AR", "CA"),
        ("K3", "Cap", "large", "Washington, D.C.", "DC", "US"), ("K4", "Null", "small", None, "XX", "US"), ("K5", "No region", "small", "City", "", "US"),
    ]
    got = port_airports(
        spark.createDataFrame(ports, "admission_port_code string, admission_port string"),
        spark.createDataFrame(airports, "airport_id string, airport_name string, airport_type string, municipality string, region_code string, country_code string"),
    )
    assert sorted((r.admission_port_code, r.airport_id) for r in got.where("airport_id is not null").collect()) == [
        ("LIT", "K1"), ("LIT", "K2"), ("TWO", "K1"), ("TWO", "K2"), ("WAS", "K3")]
    assert sorted(r.admission_port_code for r in got.where("airport_id is null").collect()) == ["END", "NIL", "ONE"]
