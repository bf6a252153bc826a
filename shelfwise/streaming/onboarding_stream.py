"""Continuous product onboarding from a stream of request files.

Each micro-batch of the request stream is one onboarding batch, with the micro-batch id as its
batch id. The batch store makes a replayed micro-batch a no-op, and products created by earlier
batches are part of the catalogue for later ones, so a restart neither loses nor repeats
products, and a redelivered request keeps its first outcome.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import onboarding
from shelfwise.schema import REQUEST_SCHEMA
from shelfwise.streaming.ledger_streams import run_to_end, state_dir, stream_table


def onboard_stream(requests: DataFrame, tables: Mapping[str, DataFrame], as_of, store: str,
                   checkpoint: str, scope: str = "global") -> None:
    """Run `create_products` on every micro-batch of `requests` until the stream is drained."""
    def handle(batch: DataFrame, epoch: int) -> None:
        onboarding.create_products(tables, batch, as_of, store, epoch, scope)

    run_to_end(requests, checkpoint, handle, output_mode="append")


def create_products_stream(spark: SparkSession, root: str, as_of=None, scope: str = "global",
                           max_files_per_trigger=None) -> DataFrame:
    """Outcomes of every request onboarded from the streamed request log."""
    from shelfwise.plans.settings import report_time
    from shelfwise.sources.tables import Tables

    tables = Tables(spark, root)
    as_of = report_time(spark, tables, as_of)
    base = state_dir(spark, "create_products", root, as_of.isoformat(), scope)
    requests = stream_table(spark, root, "product_requests", REQUEST_SCHEMA,
                            max_files_per_trigger)
    onboard_stream(requests, tables, as_of, base + "/store", base + "/checkpoint", scope)
    out = onboarding.store_outcomes(spark, base + "/store")
    return out if out is not None else onboarding.empty_outcomes(spark)
