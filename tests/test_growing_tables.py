"""Work that grows with what is new: snapshot tables, the request log, and bundle lines off cycles."""

import os

from support import data_root

from shelfwise.operators.bundles import bundle_cycles
from shelfwise.plans import onboarding
from shelfwise.plans.settings import report_time
from shelfwise.sources.tables import Tables, read_requests
from shelfwise.streaming.snapshot import SnapshotTable


def _rows(df):
    return sorted(map(tuple, df.select("key", "value").collect()), key=repr)


def test_small_batch_appends_only_its_rows(spark, tmp_path):
    table = SnapshotTable(str(tmp_path / "table"), ["key"])
    first = spark.range(200_000).selectExpr("id AS key", "hash(id) AS value")
    late = spark.createDataFrame([(3, -1), (None, 5), (200_001, None)], "key long, value int")
    assert table.upsert(first, 0)
    assert table.upsert(late, 1)
    assert not table.upsert(first, 1)  # a replayed batch
    assert os.listdir(tmp_path / "table" / "whole") == ["version=000000000000"]
    assert spark.read.parquet(str(tmp_path / "table" / "changes")).count() == 3
    latest = table.latest(spark)
    assert latest.count() == 200_002
    assert _rows(latest.where("key IS NULL OR key IN (3, 200001)")) == [
        (200_001, None), (3, -1), (None, 5)]
    assert table.previous(spark, 1).count() == 200_000


def test_large_changes_are_merged(spark, tmp_path):
    table = SnapshotTable(str(tmp_path / "table"), ["key"])
    for batch in range(4):
        table.upsert(spark.range(batch, batch + 3).selectExpr("id AS key", f"{batch} AS value"), batch)
    assert len(os.listdir(tmp_path / "table" / "whole")) > 1
    assert _rows(table.latest(spark)) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (5, 3)]


def test_requests_added_to_the_log_become_the_next_batch(spark, tmp_path):
    root, store = data_root("sf0.001"), str(tmp_path / "store")
    tables, log = Tables(spark, root), read_requests(spark, root)
    as_of = report_time(spark, tables)
    some = log.where("request_seq % 2 = 0")
    first = onboarding.create_new_products(tables, some, as_of, store)
    assert first.count() == some.select("request_seq").distinct().count()
    for _ in range(2):
        both = onboarding.create_new_products(tables, log, as_of, store)
        assert both.count() == log.select("request_seq").distinct().count()
        assert sorted(os.listdir(store)) == ["batch_id=0", "batch_id=1"]


def test_lines_off_the_cycle_do_not_hide_it(spark):
    lines = [(1, 2), (2, 3), (3, 1), (3, 2), (9, 8), (8, 1), (2, 20), (20, 21), (21, 22), (5, 5)]
    found = bundle_cycles(spark.createDataFrame(lines, "bundle_id long, component_id long"))
    assert {tuple(r) for r in found.collect()} == {(1, 3), (2, 2), (3, 2)}
    tree = spark.createDataFrame(lines[4:], "bundle_id long, component_id long")
    assert bundle_cycles(tree).count() == 0
