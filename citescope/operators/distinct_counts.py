"""Numbers of different publications in any period, from summaries stored per day and country.

A publication with organizations in three countries counts for each of them but once for all together,
and so daily numbers cannot be added up. The summaries are HyperLogLog sketches instead: the union
of any of them estimates the number of different publications behind it, exactly while it is small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citescope.functions.dates import parse_date
from citescope.operators.affiliations import attach_organizations, explode_affiliations
from citescope.operators.countries import normalize_country_code

#: Base-2 logarithm of a sketch's registers. 2^15 give a standard error of 0.6% and 32 KB at most.
SKETCH_SIZE = 15


def daily_country_sketches(current: DataFrame, orgs: DataFrame, iso: DataFrame, hot_ids: list[str] | None = None) -> DataFrame:
    """Sketch of the publications of each day and country: (date, country_code, publications).

    A publication belongs to the alpha-3 codes of its organizations; those without a readable date or a known
    country are left out. Sketches are filled before the shuffle, so frequent countries and days are no burden.
    ``hot_ids`` names very frequent organizations, which are joined apart.
    """
    dated = current.select("id", "research_orgs", parse_date(F.col("date")).alias("date")).where("date is not null")
    placed = attach_organizations(explode_affiliations(dated).where("org_id is not null"), orgs, hot_ids)
    coded = normalize_country_code(placed.select("id", "date", "address.country_code"), iso).where("country_code is not null")
    return coded.groupBy("date", "country_code").agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("publications"))


def publications_in_period(sketches: DataFrame, first: date, last: date, countries: list[str] | None = None) -> DataFrame:
    """Different publications from ``first`` to ``last``, both included: (country_code, publications).

    One row for each country with any and one, with a null code, for all together. ``countries`` limits both to
    some alpha-3 codes. Only the stored ``sketches`` are read, those of other days not at all.
    """
    chosen = sketches.where(F.col("date").between(F.lit(first), F.lit(last)))
    if countries is not None:
        chosen = chosen.where(F.col("country_code").isin(countries))
    per_country = chosen.groupBy("country_code").agg(F.hll_union_agg("publications").alias("publications"))
    together = per_country.agg(F.hll_union_agg("publications").alias("publications"))
    number = F.coalesce(F.hll_sketch_estimate("publications"), F.lit(0)).cast("bigint").alias("publications")
    return per_country.select("country_code", number).union(together.select(F.lit(None).cast("string"), number))
