"""Streaming jobs, fed in several files and restarted midway, end equal to their batch jobs;
copies arriving in later files or after a restart count once."""

import glob
import os
import shutil

from support import data_root

from shelfwise.operators import ledger as ledger_ops
from shelfwise.plans import alerts as alert_plan
from shelfwise.plans import jobs
from shelfwise.plans.settings import report_time
from shelfwise.schema import REQUEST_SCHEMA, TABLES
from shelfwise.sources.tables import Tables, read_requests, read_table, table_path
from shelfwise.streaming import ingest, ledger_streams, onboarding_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _root_with_parts(tmp_path, name):
    """A copy of the sf0.01 tables in a new root, leaving out table `name` (written in parts)."""
    src = data_root("sf0.01")
    root = tmp_path / "root"
    root.mkdir()
    for table in TABLES + ("product_requests",):
        if table != name:
            shutil.copy(table_path(src, table), table_path(str(root), table))
    return str(root)


def _split_ledger(spark, tmp_path):
    src = data_root("sf0.01")
    ledger = read_table(spark, src, "inventory_transactions")
    root = _root_with_parts(tmp_path, "inventory_transactions")
    first = ledger.where("id % 3 = 0")
    second = ledger.where("id % 3 = 1")
    # The last part holds the rest plus copies of rows already delivered in the first part.
    third = ledger.where("id % 3 = 2").unionByName(first.where("id % 7 = 0"))
    return root, [first, second, third]


def _drop_file(df, folder, part_index, tmp_root):
    """Deliver `df` as one new Parquet file in `folder`, as an upstream writer would."""
    staging = os.path.join(tmp_root, f"staging-{os.path.basename(folder)}-{part_index}")
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    (data,) = glob.glob(os.path.join(staging, "*.parquet"))
    shutil.copy(data, os.path.join(folder, f"part-{part_index:05d}.parquet"))


def _stream_write(root, part_index, df):
    _drop_file(df, table_path(root, "inventory_transactions"), part_index, os.path.dirname(root))


def test_ledger_streams_survive_a_restart(spark, tmp_path):
    root, parts = _split_ledger(spark, tmp_path)
    _stream_write(root, 0, parts[0])
    _stream_write(root, 1, parts[1])
    ledger_streams.ledger_balance_stream(spark, root, max_files_per_trigger=1)
    ledger_streams.daily_sales_stream(spark, root, max_files_per_trigger=1)
    ledger_streams.transfer_matching_stream(spark, root, max_files_per_trigger=1)
    _stream_write(root, 2, parts[2])
    balance = ledger_streams.ledger_balance_stream(spark, root, max_files_per_trigger=1)
    daily = ledger_streams.daily_sales_stream(spark, root, max_files_per_trigger=1)
    transfers = ledger_streams.transfer_matching_stream(spark, root, max_files_per_trigger=1)

    full = read_table(spark, root, "inventory_transactions")
    totals = ledger_ops.ledger_totals(full)
    last = ledger_ops.dedupe_ledger(full).groupBy("inventory_id").agg({"created_at": "max"})
    expected_balance = totals.join(last, "inventory_id").select(
        "inventory_id", "ledger_total", "movements", "max(created_at)")
    assert _rows(balance) == _rows(expected_balance)
    assert _rows(transfers) == _rows(ledger_ops.transfer_pairs(full))
    sales = ledger_ops.daily_stock_movements(full).where("transaction_type = 'sale'")
    assert _rows(daily) == _rows(sales.select(
        "product_id", "warehouse_id", "day", (-sales.net_change).alias("units"),
        sales.movements.alias("sale_rows")))
    # Running again over the same files changes nothing.
    assert _rows(ledger_streams.ledger_balance_stream(spark, root)) == _rows(balance)


def test_alert_stream_equals_batch_report(spark, tmp_path):
    root, parts = _split_ledger(spark, tmp_path)
    _stream_write(root, 0, parts[0])
    ledger_streams.low_stock_alerts_stream(spark, root, max_files_per_trigger=1)
    _stream_write(root, 1, parts[1])
    _stream_write(root, 2, parts[2])
    got = ledger_streams.low_stock_alerts_stream(spark, root, max_files_per_trigger=1)
    tables = Tables(spark, root)
    as_of = report_time(spark, tables)
    expected = alert_plan.public_alerts_all(alert_plan.low_stock_alerts_all(tables, as_of))
    assert _rows(got) == _rows(expected)


def test_ingest_skips_copies_and_files_already_ingested(spark, tmp_path):
    root, parts = _split_ledger(spark, tmp_path)
    _stream_write(root, 0, parts[0])
    ingest.ingest_ledger(spark, root, max_files_per_trigger=1)
    _stream_write(root, 1, parts[1])
    _stream_write(root, 2, parts[2])
    out = ingest.ingest_ledger(spark, root, max_files_per_trigger=1)
    again = ingest.ingest_ledger(spark, root)
    full = read_table(spark, root, "inventory_transactions")
    assert out.count() == full.select("id").distinct().count() == again.count()
    assert out.select("id").distinct().count() == out.count()
    expected = ingest.movement_reason(full.dropDuplicates(["id"]),
                                      read_table(spark, root, "inventory"))
    assert _rows(out) == _rows(expected.select("id", expected.reason.isNull(), "reason"))


def test_onboarding_stream_equals_one_batch(spark, tmp_path):
    src = data_root("sf0.01")
    reqs = read_requests(spark, src)
    root = _root_with_parts(tmp_path, "product_requests")
    folder = table_path(root, "product_requests")
    staging = os.path.dirname(root)
    _drop_file(reqs.where("request_seq <= 100"), folder, 0, staging)
    onboarding_stream.create_products_stream(spark, root, max_files_per_trigger=1)
    _drop_file(reqs.where("request_seq > 100 AND request_seq <= 200"), folder, 1, staging)
    # The last file also redelivers requests handled in the first one.
    _drop_file(reqs.where("request_seq > 200 OR request_seq <= 20"), folder, 2, staging)
    got = onboarding_stream.create_products_stream(spark, root, max_files_per_trigger=1)
    batch = jobs.create_products(spark, src)
    cols = ["request_seq", "status", "reason", "company_id", "sku", "warehouse_id", "price",
            "quantity"]
    assert _rows(got.select(*cols)) == _rows(batch.select(*cols))
    created = got.where("reason = 'CREATED'")
    ids = [r.product_id for r in created.collect()]
    assert len(ids) == len(set(ids))
    start = read_table(spark, src, "products").agg({"id": "max"}).first()[0]
    assert min(ids) > start
    assert read_requests(spark, root).schema == REQUEST_SCHEMA
