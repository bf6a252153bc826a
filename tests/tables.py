"""Building small inventory tables in memory, with every column of the declared schemas."""

from __future__ import annotations

from datetime import datetime

from shelfwise.schema import SCHEMAS


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of table `name`; columns a row leaves out are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def empty_tables(spark) -> dict:
    return {name: frame(spark, name, []) for name in SCHEMAS}


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)
