"""A small hand-built corpus whose expected reports are worked out by hand.

Organizations g1..g5 (g1 and g3 share a name; g4 has no coordinates; g5's only
publication has no citations) and publications p1..p8 (p7 has no organizations,
p4 cites g9 which is not in the registry, p5 has no title and p8 no date).
"""

from __future__ import annotations

import datetime

from citescope import schemas

T0 = datetime.datetime(2021, 1, 1, 0, 0, 0)


def org(i, name, country, code, lat, lon):
    return (i, name, (country, None, None, lat, lon, code, None))


ORGS = [
    org("g1", "Alder University", "United States", "US", 42.25, -71.0),
    org("g2", "Birch Institute", "United Kingdom", "GB", 51.75, -1.25),
    org("g3", "Alder University", "United States", "US", 36.75, -119.75),
    org("g4", "Cedar Hospital", "Namibia", "NA", None, None),
    org("g5", "Dune Lab", "Germany", "DE", 52.5, 13.5),
]


def pub(i, title, date, orgs, cited, score, at=T0, concepts=None):
    return (
        i, None if title is None else (title,), None, date, ("Journal",), ("Publisher",), "article",
        concepts, orgs, (cited, None), (score,), at,
    )


PUBS = [
    pub("p1", "A vaccine trial", "2020-01-15", ["g1", "g2"], 10, 900.0),
    pub("p2", "Vaccine uptake", "2020-01-15", ["g1", "g3"], 4, 800.0),
    pub("p3", "Neutralizing antibody titres", "2020-01-20", ["g3", "g4"], 5, 700.0),
    pub("p4", "Mass vaccination", "2020-03-02", ["g2", "g9"], 3, 600.0),
    pub("p5", None, "2020-04-10", ["g5"], None, 500.0),
    pub("p6", "Waning antibodies", "2020-04-10", ["g1", "g2"], 1, None),
    pub("p7", "Unaffiliated vaccine essay", "2020-05-01", [], 99, 999.0),
    pub("p8", "Notes on vaccines", None, ["g1"], 0, 100.0),
]

# ISO rows for the codes above (made up for the test; real codes and names).
ISO = [
    ("US", "USA", "United States"),
    ("GB", "GBR", "United Kingdom"),
    ("DE", "DEU", "Germany"),
    ("NA", "NAM", "Namibia"),
]


def frames(spark, pubs=None):
    p = spark.createDataFrame(PUBS if pubs is None else pubs, schemas.PUBLICATIONS)
    o = spark.createDataFrame(ORGS, schemas.ORGANIZATIONS)
    iso = spark.createDataFrame(ISO, schemas.COUNTRY_CODES)
    return p, o, iso
