"""Warehouse tables for dashboards: fares that point to routes and airlines by lasting keys.

A route's or airline's key is the id of its first offer. It needs no counter, is the same in a
repeated load, and never changes once stored. A load writes new routes and airlines first, then
the fares that use them, so a stopped load is completed by running it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.names import name_key
from farelake.operators.airlines import airline_lookup
from farelake.operators.typed import fare_facts
from farelake.sinks.versioned import VersionedTable
from farelake.sources.lake import high_water_mark, rows_after_mark

ROUTES = "route_key long, departure string, arrival string"
AIRLINES = "airline_key long, name_key string, airline_name string"
FARES = (
    "id long, load_no int, route_key long, airline_key long, date_leave date, date_return date, scraping_date date, "
    "price long, year string, month string"
)


@dataclass(frozen=True)
class FareWarehouse:
    """The three tables under one folder; fares are partitioned by the month of observation."""

    fares: VersionedTable
    routes: VersionedTable
    airlines: VersionedTable


def fare_warehouse(spark: SparkSession, path: str) -> FareWarehouse:
    def table(name: str, columns: str, keys: tuple[str, ...] = ()) -> VersionedTable:
        return VersionedTable(spark, f"{path}/{name}", spark.createDataFrame([], columns).schema, keys)

    return FareWarehouse(table("fares", FARES, ("year", "month")), table("routes", ROUTES), table("airlines", AIRLINES))


def _add_new(members: DataFrame, table: VersionedTable, key: list[str]) -> DataFrame:
    """Store the members whose natural key is new, and return all that are stored."""
    new = members.join(table.read(), key, "left_anti").select(*table.schema.names)
    if not new.isEmpty():
        table.append(new)
    return table.read()


def load_offers(warehouse: FareWarehouse, offers: DataFrame, airlines: DataFrame, load_no: int) -> None:
    """Add the offers above the largest id stored; loading the same offers again adds nothing.

    Offers without a city have no route key, offers without a company no airline key. Companies that
    differ only in case and accents are one airline; it is named as in ``airlines``, else as in its first offer.
    """
    mark, _ = high_water_mark(warehouse.fares.read(), "id")
    new = rows_after_mark(offers, "id", mark)
    if new.isEmpty():
        return
    first = new.where("departure IS NOT NULL AND arrival IS NOT NULL").groupBy("departure", "arrival").agg(F.min("id").alias("route_key"))
    routes = _add_new(first, warehouse.routes, ["departure", "arrival"])
    # Names are folded once per distinct text.
    companies = new.where("company IS NOT NULL").groupBy("company").agg(F.min("id").alias("id")).withColumn("name_key", name_key("company"))
    listed = airline_lookup(airlines).groupBy("name_key").agg(F.min("airline_name").alias("listed"))
    seen = companies.groupBy("name_key").agg(F.min("id").alias("airline_key"), F.min_by("company", "id").alias("company"))
    named = seen.join(listed, "name_key", "left").withColumn("airline_name", F.coalesce("listed", "company"))
    known = _add_new(named, warehouse.airlines, ["name_key"])
    fares = (
        fare_facts(new).join(routes, ["departure", "arrival"], "left")
        .join(companies.select("company", "name_key").join(known, "name_key"), "company", "left")
        .withColumns({
            "load_no": F.lit(load_no), "year": F.date_format("scraping_date", "yyyy"), "month": F.date_format("scraping_date", "MM"),
        })
    )
    warehouse.fares.append(fares)


def named_fares(warehouse: FareWarehouse) -> DataFrame:
    """Every stored fare with the name of its airline."""
    return warehouse.fares.read().join(warehouse.airlines.read(), "airline_key", "left").select(
        "id", "load_no", "route_key", "airline_key", "airline_name", "date_leave", "date_return", "scraping_date", "price"
    )
