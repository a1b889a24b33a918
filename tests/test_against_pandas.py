"""Jobs without expected SQL, checked against plain pandas recomputations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from starforge import jobs


def _pdf(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _current_codebook_id(data_dir):
    books = _pdf(data_dir, "codebook_texts")
    return int(books.sort_values("revised_on").codebook_id.iloc[-1])


def _whole(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else str(int(x))


@pytest.fixture(scope="module")
def records(sf001):
    return _pdf(sf001, "arrival_records")


def test_top_destinations(spark, sf001, records):
    states = jobs.dim_states(spark, sf001).toPandas()
    per = records.dropna(subset=["i94addr"]).groupby("i94addr")["cicid"].nunique()
    joined = states.merge(per.rename("arrivals"), left_on="state_code", right_index=True)
    joined = joined.sort_values(["arrivals", "state", "state_code"], ascending=[False, True, True]).head(10)
    got = jobs.top_destinations(spark, sf001).toPandas()
    assert list(got["state_code"]) == list(joined["state_code"])
    assert list(got["arrivals"]) == list(joined["arrivals"])
    assert list(got["rank"]) == list(range(1, len(joined) + 1))


def test_arrivals_by_origin_country(spark, sf001, records):
    countries = jobs.dim_origin_country(spark, sf001).toPandas()
    labels = dict(zip(countries.origin_country_code, countries.origin_country))
    codes = records.i94cit.map(_whole)
    per = records.assign(code=codes).dropna(subset=["code"]).groupby("code")["cicid"].nunique()
    got = {r.country_code: (r.country, r.arrivals) for r in jobs.arrivals_by_origin_country(spark, sf001).collect()}
    assert got == {c: (labels.get(c), n) for c, n in per.items()}


def test_bucket_unknown_codes(spark, sf001, records):
    listed = set(
        jobs.codebook_extract(spark, sf001)
        .where(f"attribute = 'I94ADDR' and codebook_id = {_current_codebook_id(sf001)}")
        .toPandas()["code"]
    )
    counts = records.i94addr.value_counts(dropna=False)
    want = {}
    for raw, n in counts.items():
        raw = None if raw is None or (isinstance(raw, float) and math.isnan(raw)) else raw
        want[raw] = (None if raw is None else (raw if raw in listed else "99"), n)
    got = {r.raw_code: (r.state_code, r.records) for r in jobs.bucket_unknown_codes(spark, sf001).collect()}
    assert got == want


def test_arrivals_decoded_is_one_row_per_record(spark, sf001, records):
    got = jobs.arrivals_decoded(spark, sf001)
    assert got.count() == len(records)
    pdf = got.toPandas()
    unknown = pdf[(pdf.port_code == "XXX") | (pdf.port_code == "5T6")]
    assert (unknown.port.isin(["NOT REPORTED/UNKNOWN", "5T6"])).all()
    assert pdf.loc[pdf.mode_code.isna(), "mode"].isna().all()
    assert set(pdf.loc[pdf.mode_code == "1", "mode"]) == {"Air"}


def test_approximations_within_stated_error(spark, sf001, records):
    exact = records.dropna(subset=["i94port", "admnum"]).groupby("i94port")["admnum"].nunique()
    for r in jobs.approx_distinct_travellers_by_port(spark, sf001).collect():
        e = exact[r.port_code]
        assert abs(r.approx_distinct - e) <= (0.05 * e if e >= 100 else 5)
    flights = records.dropna(subset=["airline", "fltno"]).groupby("airline")["fltno"].nunique()
    for r in jobs.approx_distinct_flights_by_airline(spark, sf001).collect():
        e = flights[r.airline]
        assert abs(r.approx_flights - e) <= (0.05 * e if e >= 100 else 5)
    shares = records.i94port.value_counts(dropna=False) / len(records)
    got = {r.port_code: r.est_share for r in jobs.approx_top_ports(spark, sf001).collect()}
    for port, share in shares.items():
        port = None if isinstance(port, float) else port
        if share >= 0.02:
            assert abs(got[port] - share) <= 0.005
        if share < 0.015:
            assert port not in got


def test_age_quantiles_rank_error(spark, sf001, records):
    aged = records[records.i94bir.notna() & (records.i94bir >= 0)]
    groups = aged.assign(code=aged.i94visa.map(_whole)).groupby("code", dropna=False)
    got = {r.visa_category_code: r for r in jobs.approx_age_quantiles_by_visa(spark, sf001).collect()}
    for code, g in groups:
        code = None if isinstance(code, float) else code
        ages = np.sort(g.i94bir.to_numpy())
        n = len(ages)
        r = got[code]
        assert r.rows == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = np.searchsorted(ages, v, "left"), np.searchsorted(ages, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_quarantine_reasons(spark, sf001, records):
    got = jobs.quarantine_invalid_records(spark, sf001).toPandas()
    assert not got.duplicated(["cicid", "ingested_at", "reason"]).any()
    ports = set(jobs.dim_port(spark, sf001).toPandas().admission_port_code)
    bad_ports = records[records.i94port.isna() | ~records.i94port.isin(ports)]
    want = set(zip(bad_ports.cicid, pd.to_datetime(bad_ports.ingested_at).dt.tz_localize(None)))
    have = got[got.reason == "unknown_port"]
    assert set(zip(have.cicid, pd.to_datetime(have.ingested_at))) == want
    missing = records[records.arrdate.isna()]
    assert (got.reason == "missing_arrival").sum() == len(missing.drop_duplicates(["cicid", "ingested_at"]))


def test_state_arrivals_per_capita(spark, sf001, records):
    demo = jobs.dim_demographic(spark, sf001).toPandas()
    per = records.dropna(subset=["i94addr"]).groupby("i94addr")["cicid"].nunique()
    for r in jobs.state_arrivals_per_capita(spark, sf001).collect():
        pop = int(demo.loc[demo.state_code == r.state_code, "total_population"].iloc[0])
        assert r.total_population == pop > 0
        assert r.arrivals == int(per.get(r.state_code, 0))
        assert math.isclose(r.per_100k, r.arrivals * 100000 / pop)


def test_climate_jobs(spark, data_root):
    sf = f"{data_root}/sf0.1"
    temp = jobs.dim_temperature(spark, sf).toPandas().dropna(subset=["average_temperature"])
    temp["norm"] = temp.country.str.replace(r"\s+", " ", regex=True).str.strip().str.upper()
    slopes = {r.country: r for r in jobs.country_warming_slope(spark, sf).collect()}
    for name, g in temp.groupby("norm"):
        t = g.year + (g.month - 1) / 12
        expect = np.polyfit(t, g.average_temperature, 1)[0] * 10 if t.nunique() >= 2 else None
        r = slopes[name]
        assert r.months == len(g) and r.first_year == g.year.min() and r.last_year == g.year.max()
        assert math.isclose(r.slope_per_decade, expect, rel_tol=1e-6, abs_tol=1e-9)
    hottest = jobs.hottest_months(spark, sf).toPandas()
    for country, g in temp.groupby("country"):
        top = g.sort_values(["average_temperature", "year", "month"], ascending=[False, True, True]).head(3)
        mine = hottest[hottest.country == country].sort_values("rank")
        assert list(zip(mine.year, mine.month)) == list(zip(top.year, top.month))
    anomaly = jobs.temperature_anomaly(spark, sf).toPandas()
    base = temp.groupby(["country", "month"]).average_temperature.mean()
    merged = anomaly.merge(base.rename("b").reset_index(), on=["country", "month"])
    assert len(merged) == len(temp)
    assert np.allclose(merged.baseline, merged.b) and np.allclose(merged.anomaly, merged.average_temperature - merged.b)


def test_profiles(spark, sf001):
    nulls = {(r.table_name, r.column_name): r for r in jobs.null_profile(spark, sf001).collect()}
    lengths = {(r.table_name, r.column_name): r for r in jobs.profile_string_lengths(spark, sf001).collect()}
    schema = {(r.table_name, r.column_name): r for r in jobs.profile_table(spark, sf001).collect()}
    for table in ("arrival_records", "city_demographics", "airport_codes", "code_pages"):
        pdf = _pdf(sf001, table)
        for i, c in enumerate(pdf.columns):
            assert nulls[(table, c)].null_count == int(pdf[c].isna().sum())
            assert schema[(table, c)].ordinal == i + 1 and schema[(table, c)].row_count == len(pdf)
            if pdf[c].dtype == object and pdf[c].map(lambda v: isinstance(v, str)).any():
                lens = pdf[c].dropna().map(len)
                assert (lengths[(table, c)].min_length, lengths[(table, c)].max_length) == (lens.min(), lens.max())
    assert schema[("arrival_records", "ingested_at")].data_type == "timestamp"
    assert schema[("arrival_records", "cicid")].data_type == "double"


def test_warming_correlation_matches_numpy(spark, data_root):
    sf = f"{data_root}/sf0.1"
    row = jobs.warming_correlation(spark, sf).first()
    slopes = {r.country: r.slope_per_decade for r in jobs.country_warming_slope(spark, sf).collect() if r.slope_per_decade is not None}
    countries = jobs.dim_origin_country(spark, sf).toPandas()
    countries["norm"] = countries.origin_country.str.replace(r"\s+", " ", regex=True).str.strip().str.upper()
    records = _pdf(sf, "arrival_records")
    per = records.assign(code=records.i94res.map(_whole)).dropna(subset=["code"]).groupby("code").cicid.nunique()
    by_name = countries.merge(per.rename("n"), left_on="origin_country_code", right_index=True).groupby("norm").n.sum()
    matched = [(slopes[c], by_name[c]) for c in by_name.index if c in slopes]
    assert row.matched_countries == len(matched)
    assert row.unmatched_origins == sum(1 for c in by_name.index if c not in slopes)
    assert row.unmatched_temperature == sum(1 for c in slopes if c not in by_name.index)
    if len(matched) >= 3:
        x, y = np.array(matched, dtype=float).T
        assert math.isclose(row.correlation, np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    else:
        assert row.correlation is None


def _sorted_tuples(frame, columns):
    tuples = {tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in row) for row in frame[columns].itertuples(index=False)}
    return sorted(tuples, key=lambda t: tuple((v is not None, v if v is not None else "") for v in t))


def test_dense_dimension_ids_against_pandas(spark, sf001, records):
    visa = records.assign(code=records.i94visa.map(_whole))
    want = _sorted_tuples(visa, ["visatype", "visapost", "code"])
    got = jobs.dim_visa(spark, sf001).orderBy("visa_id").collect()
    assert [(r.visa_type, r.visa_issuer, r.visa_category_code) for r in got] == want
    assert [r.visa_id for r in got] == list(range(1, len(want) + 1))
    labels = {"1": "Business", "2": "Pleasure", "3": "Student"}
    assert all(r.visa_category == (labels.get(r.visa_category_code, r.visa_category_code)) for r in got)
    modes = records.assign(code=records.i94mode.map(_whole))
    want = _sorted_tuples(modes, ["code", "airline", "fltno"])
    got = jobs.dim_arrival_mode(spark, sf001).orderBy("arrival_mode_id").collect()
    assert [(r.mode_code, r.airline, r.flight_number) for r in got] == want


def test_fact_columns_against_pandas(spark, sf001, records):
    fact = jobs.fact_application(spark, sf001).toPandas()
    assert len(fact) == len(records)
    assert sorted(fact.file_id) == sorted(records.cicid.astype("int64"))
    digits = records.insnum.dropna()
    digits = digits[digits.str.fullmatch(r"[0-9]+")]
    assert sorted(fact.ins_number.dropna().astype("int64")) == sorted(digits.astype("int64"))
    import datetime as dt
    import re

    def mdy(text):
        if not isinstance(text, str) or not re.fullmatch(r"[0-9]{8}", text):
            return None
        try:
            return dt.datetime.strptime(text, "%m%d%Y").date()
        except ValueError:
            return None

    limits = records.dtaddto.map(mdy)
    assert sorted(fact.limit_date.dropna()) == sorted(limits.dropna())
    assert fact[["visa_id", "status_flag_id", "arrival_mode_id"]].notna().all().all()


def test_arrivals_by_port_month_against_pandas(spark, sf001, records):
    ports = jobs.dim_port(spark, sf001).toPandas()
    labels = dict(zip(ports.admission_port_code, ports.admission_port))
    dated = records.dropna(subset=["arrdate", "i94port"])
    month = (pd.Timestamp("1960-01-01") + pd.to_timedelta(dated.arrdate.apply(math.floor), unit="D")).dt.to_period("M").dt.to_timestamp().dt.date
    want = dated.assign(month=month).groupby(["i94port", "month"]).cicid.nunique()
    got = {(r.port_code, r.month): (r.port, r.arrivals) for r in jobs.arrivals_by_port_month(spark, sf001).collect()}
    assert got == {(p, m): (labels.get(p), n) for (p, m), n in want.items()}


def test_calendar_against_python(spark, sf001, records):
    import datetime as dt
    import re

    def strict(text, fmt):
        if not isinstance(text, str) or not re.fullmatch(r"[0-9]{8}", text):
            return None
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            return None

    def day(value):
        if value is None or math.isnan(value):
            return None
        return dt.date(1960, 1, 1) + dt.timedelta(days=math.floor(value))

    want = set()
    for col, fn in (("dtaddto", lambda v: strict(v, "%m%d%Y")), ("dtadfile", lambda v: strict(v, "%Y%m%d")),
                    ("arrdate", day), ("depdate", day)):
        want |= {d for d in records[col].map(fn) if d is not None}
    got = jobs.dim_date(spark, sf001).collect()
    assert {r.date for r in got} == want
    for r in got:
        iso = r.date.isocalendar()
        assert (r.year, r.month, r.day_of_month, r.week_of_year) == (r.date.year, r.date.month, r.date.day, iso[1])
        assert r.day_of_week == r.date.isoweekday() % 7 + 1
        assert r.quarter == (r.date.month - 1) // 3 + 1 and r.day_of_year == r.date.timetuple().tm_yday


def test_overstay_by_origin_country(spark, sf001, records):
    import datetime as dt
    import re

    def mdy(text):
        if not isinstance(text, str) or not re.fullmatch(r"[0-9]{8}", text):
            return None
        try:
            return dt.datetime.strptime(text, "%m%d%Y").date()
        except ValueError:
            return None

    def day(value):
        return None if value is None or math.isnan(value) else dt.date(1960, 1, 1) + dt.timedelta(days=math.floor(value))

    latest = records.sort_values(["cicid", "ingested_at"]).groupby("cicid").tail(1)
    assert latest.cicid.is_unique
    want = {}
    for r in latest.itertuples():
        code = _whole(r.i94res)
        limit, dep = mdy(r.dtaddto), day(r.depdate)
        t, w, late, still = want.get(code, (0, 0, 0, 0))
        want[code] = (
            t + 1,
            w + (limit is not None),
            late + (limit is not None and dep is not None and dep > limit),
            still + (limit is not None and dep is None and limit < dt.date(2017, 4, 30)),
        )
    got = {r.country_code: (r.travellers, r.with_limit, r.departed_late, r.open_past_limit)
           for r in jobs.overstay_by_origin_country(spark, sf001).collect()}
    assert got == want


def test_airports_against_pandas(spark, sf001):
    raw = _pdf(sf001, "airport_codes")
    kept = raw[raw["type"].isin(["small_airport", "medium_airport", "large_airport"])].drop_duplicates()
    countries = jobs.country_codes(spark, sf001).toPandas().groupby("country_code").country.min().to_dict()
    continents = jobs.continent_codes(spark, sf001).toPandas().groupby("continent_code").continent.min().to_dict()
    states = jobs.dim_states(spark, sf001).toPandas().groupby("state_code").state.min().to_dict()

    def coordinate(text, i):
        if not isinstance(text, str):
            return None
        parts = text.split(", ")
        try:
            return float(np.float32(parts[i])) if i < len(parts) else None
        except ValueError:
            return None

    want = {}
    for r in kept.itertuples():
        region = r.iso_region.split("-", 1)[1] if "-" in r.iso_region else ""
        want[r.ident] = (
            r.type.split("_")[0],
            region,
            states.get(region) if r.iso_country == "US" else None,
            countries.get(r.iso_country),
            continents.get(r.continent),
            coordinate(r.coordinates, 1),
            coordinate(r.coordinates, 0),
        )
    got = {
        r.airport_id: (r.airport_type, r.region_code, r.region, r.country, r.continent, r.latitude, r.longitude)
        for r in jobs.dim_airports(spark, sf001).collect()
    }
    assert got == want


def test_temperature_dimension_against_pandas(spark, data_root):
    folder = f"{data_root}/odd"
    raw = _pdf(folder, "city_temperatures")
    complete = raw.dropna(subset=["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"])
    day = pd.to_datetime(complete.dt, format="%Y-%m-%d", errors="coerce")
    frame = complete.assign(
        year=day.dt.year, month=day.dt.month,
        t=pd.to_numeric(complete.AverageTemperature, errors="coerce"),
        u=pd.to_numeric(complete.AverageTemperatureUncertainty, errors="coerce"),
    )
    want = frame.groupby(["Country", "year", "month"]).agg(t=("t", "mean"), u=("u", "mean"))
    got = jobs.dim_temperature(spark, folder).toPandas()
    assert len(got) == len(want) and got.temperature_id.is_unique
    merged = got.merge(want.reset_index(), left_on=["country", "year", "month"], right_on=["Country", "year", "month"])
    assert len(merged) == len(want)
    assert np.allclose(merged.average_temperature.astype(float), merged.t, equal_nan=True)
    assert np.allclose(merged.average_temperature_uncertainty.astype(float), merged.u, equal_nan=True)
    ordered = got.sort_values("temperature_id")
    assert list(ordered.temperature_id) == list(range(1, len(got) + 1))
    assert list(zip(ordered.country, ordered.year, ordered.month)) == sorted(zip(ordered.country, ordered.year, ordered.month))


def test_airports_per_state_and_decoded_labels(spark, sf001, records):
    airports = jobs.dim_airports(spark, sf001).toPandas()
    home = airports[airports.country_code == "US"]
    want = home.groupby(["region_code", "airport_type"], dropna=False).airport_id.nunique().to_dict()
    got = {(r.region_code, r.airport_type): r.airports for r in jobs.airports_per_state(spark, sf001).collect()}
    assert got == want

    entries = jobs.codebook_extract(spark, sf001).where(f"codebook_id = {_current_codebook_id(sf001)}").toPandas()
    labels = {a: dict(zip(g.code, g.label)) for a, g in entries.groupby("attribute")}

    def label(attribute, code):
        return None if code is None else labels[attribute].get(code, code)

    decoded = jobs.arrivals_decoded(spark, sf001).toPandas()
    for col, (code_col, attribute) in {
        "birth_country": ("birth_country_code", "I94CIT"),
        "residence_country": ("residence_country_code", "I94CIT"),
        "port": ("port_code", "I94PORT"),
        "mode": ("mode_code", "I94MODE"),
        "visa_category": ("visa_category_code", "I94VISA"),
        "state": ("state_code", "I94ADDR"),
    }.items():
        codes = decoded[code_col].where(decoded[code_col].notna(), None)
        expected = [label(attribute, c) for c in codes]
        assert list(decoded[col].where(decoded[col].notna(), None)) == expected, col
    assert sorted(decoded.birth_country_code.dropna()) == sorted(records.i94cit.dropna().map(_whole))
