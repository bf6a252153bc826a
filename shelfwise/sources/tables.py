"""Reading the eleven inventory tables with their declared types.

A table lives at `<root>/<name>.parquet`, a single file or a folder of part files. Columns are
never inferred: the file's own schema is compared with the declared one first, so a missing or
retyped column fails loudly with the table's name instead of turning into nulls or a silent
cast, and the data is then read through the declared schema so that Catalyst can prune columns
and push filters into the scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwise.schema import REQUEST_SCHEMA, SCHEMAS, TABLES


FOOTER_SCHEMES = ("file", "s3", "s3a", "gs")


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it in another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise `SchemaMismatch` naming the table when `found` lacks or retypes a declared column."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def check_parts(spark: SparkSession, paths: list[str], name: str, declared: T.StructType) -> None:
    """Raise `SchemaMismatch` if any part file lacks or retypes a declared column.

    Where pyarrow reaches the store (`FOOTER_SCHEMES`), tasks read the footers. In other stores Spark
    reads them one by one, a few at a time.
    """
    if len(paths) < 2:
        return
    if paths[0].split(":")[0] not in FOOTER_SCHEMES:
        with ThreadPoolExecutor(16) as pool:
            for path, found in zip(paths, pool.map(lambda p: spark.read.parquet(p).schema, paths)):
                check_schema(f"{name} ({path})", found, declared)
        return

    declared_names = declared.names

    def schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                store, path = FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))
                with store.open_input_file(path) as file:
                    stored = ParquetFile(file).schema.to_arrow_schema()
                known = pa.schema([f for f in stored if f.name in declared_names])
                types = from_arrow_schema(known, prefer_timestamp_ntz=True)
                yield pa.RecordBatch.from_pydict({"path": [uri], "stored": [types.json()]})

    parts = spark.createDataFrame([(p,) for p in paths], "path string").repartition(
        min(len(paths), 1_000))
    distinct = parts.mapInArrow(schemas, "path string, stored string").groupBy("stored").agg(
        F.min("path").alias("path"))
    for part in distinct.toLocalIterator():
        check_schema(f"{name} ({part.path})", T.StructType.fromJson(json.loads(part.stored)), declared)


def read_declared(spark: SparkSession, path: str, name: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at `path` through `declared`, after checking the stored schema against it."""
    stored = spark.read.parquet(path)
    check_schema(name, stored.schema, declared)
    check_parts(spark, stored.inputFiles(), name, declared)
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the eleven inventory tables, typed as declared in `shelfwise.schema`."""
    return read_declared(spark, table_path(root, name), name, SCHEMAS[name])


def read_requests(spark: SparkSession, root: str, name: str = "product_requests") -> DataFrame:
    """The raw request log (`request_seq`, `body`), with its fixed two-column schema."""
    return read_declared(spark, table_path(root, name), name, REQUEST_SCHEMA)


class Tables(Mapping[str, DataFrame]):
    """The inventory tables under one root folder, each read once, on first use.

    A mapping from table name to DataFrame; jobs take it so that tests can hand in small
    DataFrames built in memory instead (any mapping of the same names works).
    """

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] = TABLES):
        self.spark = spark
        self.root = root
        self._names = tuple(names)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def scan_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All eleven tables, read and checked now; raises on the first mismatching table."""
    return {name: read_table(spark, root, name) for name in TABLES}


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: `table_name` and `rows`, the stored row count, repeats included."""
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in TABLES
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
