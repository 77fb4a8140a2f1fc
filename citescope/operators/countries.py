"""Country-code lookups against the ISO 3166-1 table, expressed as joins.

ISO 3166-1 defines at most 26 x 26 alpha-2 codes, so the lookup has a proven size
bound and is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lookup(iso: DataFrame, key: str, value: str, key_alias: str, value_alias: str) -> DataFrame:
    return F.broadcast(iso.select(F.col(key).alias(key_alias), F.col(value).alias(value_alias)))


def alpha2_to_name(df: DataFrame, iso: DataFrame, column: str = "country_code", output: str = "country_name") -> DataFrame:
    """Add the lookup's country name for an alpha-2 code; unknown or null codes give null."""
    lk = _lookup(iso, "alpha2", "country_name", "_k2", output)
    return df.join(lk, df[column] == lk["_k2"], "left").drop("_k2")


def name_to_alpha3(df: DataFrame, iso: DataFrame, column: str = "country_name", output: str = "alpha3") -> DataFrame:
    """Add the alpha-3 code of an exact country name; unknown names and names of several codes give null."""
    codes = iso.groupBy("country_name").agg(F.min("alpha3").alias("alpha3"), F.max("alpha3").alias("_other"))
    lk = _lookup(codes.where(F.col("alpha3") == F.col("_other")), "country_name", "alpha3", "_kn", output)
    return df.join(lk, df[column] == lk["_kn"], "left").drop("_kn")


def normalize_country_code(df: DataFrame, iso: DataFrame, column: str = "country_code", on_unknown: str = "null") -> DataFrame:
    """Replace alpha-2 codes in ``column`` with alpha-3 codes, in place.

    Codes compare exactly, so ``gb`` and ``UK`` are unknown while ``NA`` is Namibia.
    Unknown and null codes become null, or raise with ``on_unknown="error"``.
    """
    if on_unknown not in ("null", "error"):
        raise ValueError("on_unknown must be 'null' or 'error'")
    lk = _lookup(iso, "alpha2", "alpha3", "_k2", "_a3")
    joined = df.join(lk, df[column] == lk["_k2"], "left")
    code = F.col("_a3")
    if on_unknown == "error":
        code = F.when(
            code.isNull(),
            F.raise_error(F.concat(F.lit("unknown country code: "), F.coalesce(F.col(column), F.lit("null")))),
        ).otherwise(code)
    cols = [code.alias(column) if c == column else F.col(c) for c in df.columns]
    return joined.select(*cols)


def unknown_country_codes(orgs: DataFrame, iso: DataFrame) -> DataFrame:
    """Registry rows whose code is missing (``reason='missing'``) or not in the lookup (``'unknown'``)."""
    codes = orgs.select("id", F.col("address.country_code").alias("country_code"))
    lk = _lookup(iso, "alpha2", "alpha3", "_k2", "_a3")
    joined = codes.join(lk, codes["country_code"] == lk["_k2"], "left")
    return joined.where(F.col("_a3").isNull()).select(
        "id",
        "country_code",
        F.when(F.col("country_code").isNull(), F.lit("missing")).otherwise(F.lit("unknown")).alias("reason"),
    )


def country_name_mismatches(orgs: DataFrame, iso: DataFrame) -> DataFrame:
    """Registry rows with a known code whose country text differs from the lookup name (null differs)."""
    codes = orgs.select(
        "id", F.col("address.country_code").alias("country_code"), F.col("address.country").alias("country")
    )
    named = alpha2_to_name(codes, iso).where(F.col("country_name").isNotNull())
    return named.where(~F.col("country").eqNullSafe(F.col("country_name"))).select(
        "id", "country_code", "country", "country_name"
    )


def country_code_repairs(orgs: DataFrame, iso: DataFrame) -> DataFrame:
    """Organizations whose code is missing or unknown, with the alpha-3 code that their country's name proposes."""
    lost = orgs.join(unknown_country_codes(orgs, iso).select("id"), "id", "left_semi").select(
        "id", F.col("address.country_code").alias("country_code"), F.col("address.country").alias("country")
    )
    return name_to_alpha3(lost, iso, "country", "proposed_code")
