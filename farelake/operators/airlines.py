"""Matching offer company texts to the airline list without regard to case and accents.

Only distinct company texts are folded (a few dozen at most), and the folded
lookup is joined back to the offers; AQE broadcasts it when it is small. Joint
carriers ("A, B") are split into their parts before matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.names import name_key
from farelake.functions.parsing import parse_mixed_date


def airline_lookup(airlines: DataFrame, strip: str = "both") -> DataFrame:
    """Airline list with its folded name key: ``name_key, airline_name, code_name``."""
    return airlines.select(
        name_key("name", strip).alias("name_key"),
        F.col("name").alias("airline_name"),
        "code_name",
    )


def company_matches(offers: DataFrame, airlines: DataFrame) -> DataFrame:
    """Each distinct non-NULL company text with the airline it names (or NULL)."""
    companies = offers.select("company").where(F.col("company").isNotNull()).distinct()
    keyed = companies.withColumn("name_key", name_key("company"))
    return keyed.join(airline_lookup(airlines), "name_key", "left").drop("name_key")


def unknown_airlines(raw: DataFrame, airlines: DataFrame) -> DataFrame:
    """Company texts matching no listed airline, with row counts and first/last day seen."""
    unknown = company_matches(raw, airlines).where(F.col("airline_name").isNull()).select("company")
    stats = (
        raw.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.min(parse_mixed_date("scraping_date")).alias("first_seen"),
            F.max(parse_mixed_date("scraping_date")).alias("last_seen"),
        )
    )
    return stats.join(unknown, "company", "left_semi")


def offers_with_airline_codes(raw: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every offer with the matched airline name and code (NULL when none)."""
    matches = company_matches(raw, airlines)
    return raw.select("id", "company").join(matches, "company", "left").select(
        "id", "company", "airline_name", "code_name"
    )


def canonical_airline_names(raw: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every distinct company text split on commas into parts, each matched to the list."""
    companies = raw.select("company").where(F.col("company").isNotNull()).distinct()
    parts = companies.select(
        "company",
        F.posexplode(F.split("company", ",", -1)).alias("_pos", "_part"),
    ).select(
        "company",
        (F.col("_pos") + 1).alias("part_pos"),
        F.trim("_part").alias("part"),
        (F.size(F.split("company", ",", -1)) > 1).alias("joint"),
    )
    keyed = parts.withColumn("name_key", F.when(F.col("part") != "", name_key("part")))
    return keyed.join(airline_lookup(airlines), "name_key", "left").select(
        "company", "part_pos", "part", "airline_name", "joint"
    )


class DuplicateAirlineError(ValueError):
    """Two new airlines fold to the same name."""


def new_airlines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming airlines whose folded name is not in the list yet (see :func:`seed_airlines`)."""
    keys = existing.select(name_key("name", "right").alias("_k"))
    new = (
        incoming.select("name", "code_name")
        .withColumn("_k", name_key("name", "right"))
        .join(keys, "_k", "left_anti")
    )
    clash = new.groupBy("_k").count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise DuplicateAirlineError(f"incoming airlines repeat a new name (folded: {clash[0]['_k']!r})")
    return new.drop("_k")


def seed_airlines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing airlines plus incoming ones whose folded name is new.

    Names compare after canonical decomposition, removal of combining marks,
    case folding and removal of trailing spaces. An incoming name already
    present is skipped even if its code differs; two new rows folding to the
    same name raise :class:`DuplicateAirlineError`.
    """
    return existing.select("name", "code_name").unionByName(new_airlines(existing, incoming))
