"""Parameters of scheduled reports that are not passed explicitly.

A report runs "as of" a reporting time. Unless given, it is taken from the session setting
`shelfwise.as_of`, else it is the midnight that ends the day of the latest stock-snapshot
update, i.e. the close of the day the inventory export was taken. The tenant of a single-tenant
report comes from `shelfwise.company_id`, else the lowest tenant id.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import to_datetime

AS_OF_KEY = "shelfwise.as_of"
COMPANY_KEY = "shelfwise.company_id"


def report_time(spark: SparkSession, tables: Mapping[str, DataFrame], as_of=None) -> datetime:
    if as_of is not None:
        return to_datetime(as_of)
    configured = spark.conf.get(AS_OF_KEY, None)
    if configured:
        return to_datetime(configured)
    latest = tables["inventory"].agg(F.max("updated_at")).first()[0]
    if latest is None:
        raise ValueError("no reporting time: set shelfwise.as_of or pass as_of")
    day = datetime(latest.year, latest.month, latest.day)
    return day + timedelta(days=1)


def report_company(spark: SparkSession, tables: Mapping[str, DataFrame],
                   company_id: int | None = None) -> int:
    if company_id is not None:
        return int(company_id)
    configured = spark.conf.get(COMPANY_KEY, None)
    if configured:
        return int(configured)
    lowest = tables["companies"].agg(F.min("id")).first()[0]
    if lowest is None:
        raise LookupError("there are no companies")
    return int(lowest)
