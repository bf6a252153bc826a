"""Bulk product onboarding as a batch job with an idempotent, all-or-nothing sink."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfwise.operators import onboarding as ob
from shelfwise.sources import sinks


def create_products(tables: Mapping[str, DataFrame], raw: DataFrame, as_of, store: str,
                    batch_id: int, scope: str = "global") -> DataFrame:
    """Validate one batch of requests, create accepted products with their stock rows, and
    return every request's outcome, whichever batch handled it.

    Products created by earlier batches in `store` count as catalogue (their SKUs conflict, and
    new ids continue after theirs); a request already handled by an earlier batch keeps its first
    outcome and is not processed again. A batch already written is not changed.
    """
    spark, asked = raw.sparkSession, raw.select("request_seq")
    if not sinks.batch_complete(spark, store, batch_id):
        earlier = sinks.read_store(spark, store)
        added_products = added_inventory = None
        if earlier is not None:
            raw = raw.join(earlier.select("request_seq"), "request_seq", "left_anti")
            added_products = ob.new_products(earlier)
            added_inventory = ob.new_inventory(earlier)
        rows = ob.plan_batch(raw, tables, as_of, scope, added_products, added_inventory)
        sinks.write_batch(rows, store, batch_id)
    return store_outcomes(spark, store).join(asked, "request_seq", "left_semi")


def create_new_products(tables: Mapping[str, DataFrame], raw: DataFrame, as_of, store: str,
                        scope: str = "global") -> DataFrame:
    """Onboard the requests that no batch has handled yet as the next batch, and return the outcomes
    of all batches. Without new requests nothing is written."""
    spark = raw.sparkSession
    earlier = sinks.read_store(spark, store)
    new = raw if earlier is None else raw.join(
        earlier.select("request_seq"), "request_seq", "left_anti")
    if earlier is None or not new.isEmpty():
        create_products(tables, raw, as_of, store, sinks.next_batch_id(spark, store), scope)
    return store_outcomes(spark, store)


def store_outcomes(spark, store: str) -> DataFrame | None:
    """Outcomes of every complete batch in the store."""
    rows = sinks.read_store(spark, store)
    return None if rows is None else rows.select(*ob.OUTCOME_COLUMNS)


def created_tables(spark, store: str) -> tuple[DataFrame, DataFrame] | None:
    """The products and stock rows created so far, as projections of the store."""
    rows = sinks.read_store(spark, store)
    if rows is None:
        return None
    return ob.new_products(rows), ob.new_inventory(rows)


def empty_outcomes(spark) -> DataFrame:
    return spark.createDataFrame([], sinks.ONBOARDING_SCHEMA).select(*ob.OUTCOME_COLUMNS)
