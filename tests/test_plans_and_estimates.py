"""Plan shape (pushdown, pruning, no Python UDFs or Cartesian products), the sketches' error
bounds against exact answers, and the demand forecast against a brute-force computation and
on held-out days."""

from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest
from support import data_root

from shelfwise.operators import forecast, ledger
from shelfwise.plans import jobs
from shelfwise.plans.settings import report_time
from shelfwise.sources.tables import Tables

BATCH_JOBS = [
    "low_stock_alerts", "count_alerts", "units_sold", "selling_pairs", "dedupe_ledger",
    "ledger_balance", "ledger_reconciliation", "transfer_pairs", "daily_stock_movements",
    "smoothed_velocity", "dead_stock", "future_dated_movements", "movement_audit_by_user",
    "adjustment_shrinkage", "top_selling_products", "approx_sale_size_quantiles",
    "approx_distinct_products_sold", "ghost_products", "sku_case_collisions",
    "negative_margin_products", "available_stock", "stock_count_due", "tenant_overview",
    "tenant_inventory_valuation", "preferred_supplier", "effective_lead_time",
    "cheapest_supplier", "purchase_order_totals", "supplier_delivery_performance",
    "open_purchase_orders_inbound", "po_receipt_reconciliation", "supplier_spend_monthly",
    "check_not_null", "check_ranges", "check_type_bounds", "check_unique",
    "check_foreign_keys", "check_domains", "check_tenant_isolation", "delete_blockers",
    "delete_set_null", "load_product_requests", "request_missing_fields",
    "normalize_request_fields", "check_warehouse_exists", "check_sku_conflict",
    "dedupe_request_skus", "classify_requests", "onboarding_outcome_counts", "demand_forecast",
]


def plan_of(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_root("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_sales_filters_reach_the_scan_and_columns_are_pruned(spark):
    plan = plan_of(jobs.units_sold(spark, data_root("sf0.01")))
    assert "PushedFilters: [IsNotNull(transaction_type), IsNotNull(created_at), " \
           "EqualTo(transaction_type,sale), GreaterThanOrEqual(created_at," in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "notes" not in schema and "performed_by" not in schema


def _exact_sizes(root):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT id, warehouse_id, abs(quantity_change) FROM "
        f"'{root}/inventory_transactions.parquet' WHERE transaction_type = 'sale'").fetchall()
    sizes = defaultdict(list)
    for _, wh, size in rows:
        sizes[wh].append(size)
    return sizes


def test_quantiles_are_within_their_rank_bounds(spark):
    root = data_root("sf0.01")
    exact = _exact_sizes(root)
    got = jobs.approx_sale_size_quantiles(spark, root).collect()
    assert {r.warehouse_id for r in got} == set(exact)
    for r in got:
        values = sorted(exact[r.warehouse_id])
        n = len(values)
        assert r.sale_rows == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.warehouse_id, q, v)
            assert any((q - 0.01) * n <= k <= (q + 0.01) * n + 1 for k in ranks)


def test_distinct_products_within_five_percent(spark):
    root = data_root("sf0.01")
    exact = dict(((c, m), n) for c, m, n in duckdb.connect().execute(
        f"SELECT w.company_id, CAST(date_trunc('month', t.created_at) AS DATE), "
        f"count(DISTINCT t.product_id) FROM '{root}/inventory_transactions.parquet' t "
        f"JOIN '{root}/warehouses.parquet' w ON w.id = t.warehouse_id "
        f"WHERE t.transaction_type = 'sale' GROUP BY ALL").fetchall())
    got = {(r.company_id, r.month): r.distinct_products
           for r in jobs.approx_distinct_products_sold(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_top_sellers_meet_the_share_rule(spark):
    root = data_root("sf0.01")
    tables = Tables(spark, root)
    as_of = report_time(spark, tables)
    units = {r.product_id: r.units_sold for r in
             ledger.product_units_sold(tables["inventory_transactions"], as_of).collect()}
    total = sum(u for u in units.values() if u > 0)
    got = {r.product_id: r.units_estimate
           for r in jobs.approx_top_sellers(spark, root).collect()}
    for p, u in units.items():
        if u >= 0.01 * total:
            assert p in got and abs(got[p] - u) <= 0.001 * total
        if u < 0.009 * total:
            assert p not in got


def _brute_forecast(root, as_of, history, horizon, alpha, prior):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT id, product_id, warehouse_id, quantity_change, created_at FROM "
        f"'{root}/inventory_transactions.parquet' WHERE transaction_type = 'sale' "
        f"AND created_at >= ? AND created_at < ?",
        [as_of - timedelta(days=history), as_of]).fetchall()
    daily = defaultdict(lambda: defaultdict(float))
    for _, p, w, q, t in rows:
        k = -((t - as_of) // timedelta(days=1))
        daily[(p, w)][k] -= q
    out = {}
    weights = sum((1 - alpha) ** (k - 1) for k in range(1, history + 1))
    for pair, by_k in daily.items():
        level = sum(v * (1 - alpha) ** (k - 1) for k, v in by_k.items()) / weights
        mean = sum(by_k.values()) / history
        per_wd = defaultdict(float)
        n_wd = defaultdict(int)
        for k in range(1, history + 1):
            n_wd[(as_of - timedelta(days=k)).weekday()] += 1
        for k, v in by_k.items():
            per_wd[(as_of - timedelta(days=k)).weekday()] += v
        for j in range(horizon):
            day = as_of + timedelta(days=j)
            wd = day.weekday()
            profile = ((per_wd[wd] + prior * mean) / ((n_wd[wd] + prior) * mean)
                       if mean > 0 else 1.0)
            out[(pair[0], pair[1], day.date())] = max(level * profile, 0.0)
    return out


def test_forecast_equals_brute_force(spark):
    root = data_root("sf0.01")
    tables = Tables(spark, root)
    as_of = report_time(spark, tables)
    got = {(r.product_id, r.warehouse_id, r.day): r.forecast_units for r in
           forecast.demand_forecast(tables["inventory_transactions"], as_of, 91, 14).collect()}
    expected = _brute_forecast(root, as_of, 91, 14, 0.2, 2.0)
    assert set(got) == set(expected)
    for key, v in expected.items():
        assert got[key] == pytest.approx(v, rel=1e-9, abs=1e-12)


def _sold(con, root, start, end):
    out = defaultdict(float)
    for p, w, u in con.execute(
            f"SELECT product_id, warehouse_id, -sum(quantity_change) FROM (SELECT DISTINCT id, "
            f"product_id, warehouse_id, quantity_change FROM "
            f"'{root}/inventory_transactions.parquet' WHERE transaction_type = 'sale' "
            f"AND created_at >= ? AND created_at < ?) GROUP BY ALL", [start, end]).fetchall():
        out[(p, w)] = u
    return out


def test_forecast_beats_the_flat_rate_on_held_out_days(spark):
    """Trained on history up to four weeks before the reporting time, the forecast's total for
    those four weeks is closer to what sold than the flat 30-day rate it replaces."""
    root = data_root("sf0.1")
    tables = Tables(spark, root)
    end = report_time(spark, tables)
    start = end - timedelta(days=28)
    fc = forecast.demand_forecast(tables["inventory_transactions"], start, 91, 28)
    pred = {(r[0], r[1]): r[2] for r in
            fc.groupBy("product_id", "warehouse_id").sum("forecast_units").collect()}
    con = duckdb.connect()
    actual = _sold(con, root, start, end)
    flat = _sold(con, root, start - timedelta(days=30), start)
    keys = set(pred) | set(actual) | set(flat)
    err = sum(abs(pred.get(k, 0.0) - actual.get(k, 0.0)) for k in keys) / len(keys)
    flat_err = sum(abs(flat.get(k, 0.0) / 30 * 28 - actual.get(k, 0.0)) for k in keys) / len(keys)
    assert err < flat_err
