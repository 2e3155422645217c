"""Counties found by name and counties taken together with those around them."""

import math
import random

import pytest

from casewatch.plans import counties, counties_sql
from casewatch.config import DEFAULT_AS_OF
from casewatch.functions.dates import file_name_for, report_file_dates
from casewatch.sources.county_reports import days_between
from oracle import diff


@pytest.mark.parametrize("name", ["US_COUNTY_CODES_BY_NAME", "US_COUNTY_AREA_INCIDENCE"])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert diff(getattr(counties, name.lower())(spark, folder), folder, getattr(counties_sql, name)) is None


def test_names_match_but_for_case_composition_and_white_space(spark):
    # Made-up counties and report lines.
    census = spark.createDataFrame(
        [
            ("Peña County, Northland", "10", "01", "0000001"),
            ("Old  Town city, Northland", "20", "01", "0000002"),
            ("Twin County, Northland", "30", "01", "0000003"),
            ("Twin Parish, Northland", "40", "01", "0000004"),
            ("Carson City, Northland", "50", "01", "0000005"),
            ("Isle", "60", "02", "0000000"),
        ],
        "name string, pop string, state string, county string",
    )
    lines = [
        ("composed apart", "PEÑA", "Northland"),
        ("no accent", "Pena", "Northland"),
        ("wide", " old town", "northland "),
        ("two", "Twin", "Northland"),
        ("kind kept", "Carson City", "Northland"),
        ("kind lost", "Carson", "Northland"),
        ("territory", None, "ISLE"),
        ("no state", "Twin", None),
        ("empty", "", ""),
    ]
    days = [file_name_for(day) for day in days_between(*report_file_dates(DEFAULT_AS_OF))]
    rows = [(days[0], "US", None, name, state, key, None, None, 1) for key, name, state in lines]
    rows += [(day, "US", 10000001.0, "x", "Northland", "known", None, None, 1) for day in days]
    reports = spark.createDataFrame(
        rows,
        "source_file string, country_region string, fips double, admin2 string, province_state string, "
        "combined_key string, lat double, long_ double, confirmed long",
    )
    found = {r.combined_key: (r.matches, r.population) for r in counties.codes_by_name(reports, census, DEFAULT_AS_OF).collect()}
    assert found == {
        "composed apart": (1, 10),
        "no accent": (0, None),
        "wide": (1, 20),
        "two": (2, None),
        "kind kept": (1, 50),
        "kind lost": (0, None),
        "territory": (1, 60),
        "no state": (0, None),
        "empty": (0, None),
    }


@pytest.mark.parametrize("radius", [0.0, 100.0, 3000.0, 30000.0])
def test_areas_equal_all_pairs(spark, radius):
    rng = random.Random(1)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    places += [(10 + rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179, 180)) for _ in range(50)]
    places += [(90.0, 5.0), (89.9, -170.0), (-90.0, 0.0), *places[:10]]
    rows = [(lat, long, i) for i, (lat, long) in enumerate(places)]

    def near(a, b):
        a, b = [math.radians(x) for x in a], [math.radians(x) for x in b]
        h = math.sin((a[0] - b[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((a[1] - b[1]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h))) <= radius

    got = counties.with_area(spark.createDataFrame(rows, "lat double, long_ double, cases long"), ["cases"], radius)
    want = {p: [i for i, other in enumerate(places) if near(p, other)] for p in places}
    assert {(r.lat, r.long_): (r.around, r.cases) for r in got.collect()} == {p: (len(w), sum(w)) for p, w in want.items()}
