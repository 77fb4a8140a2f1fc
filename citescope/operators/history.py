"""Organizations as they were on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citescope import schemas


def affiliations_as_of(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Pairs (pubid, org_id, date) with the organization's version in force on the date.

    A version holds from its ``valid_from`` until the id's next one. Pairs without a version, such as
    those without a date or older than the first version, stay with null fields. Versions are found
    once per organization and day, so an organization on very many publications is spread over its
    days before the pairs are joined. ``pairs`` is read twice and should be a stored table.
    """
    next_from = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    versions = history.dropDuplicates(["id", "valid_from"]).withColumn("valid_to", next_from)
    days = pairs.select("org_id", "date").where("org_id is not null and date is not null").distinct()
    in_force = (days["org_id"] == versions["id"]) & (days["date"] >= versions["valid_from"]) & (
        versions["valid_to"].isNull() | (days["date"] < versions["valid_to"])
    )
    address = [F.col(f"address.{f.name}").alias(f.name) for f in schemas.ADDRESS.fields]
    found = days.join(versions, in_force).select("org_id", "date", "valid_from", "name", *address)
    return pairs.join(found, ["org_id", "date"], "left").select("pubid", "org_id", "date", *found.columns[2:])
