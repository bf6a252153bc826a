"""The alert document round-trips: parsed back, it holds exactly the report's page, its totals
and explicit nulls."""

import json

from support import data_root

from shelfwise.plans import alerts, jobs
from shelfwise.plans.settings import report_company, report_time
from shelfwise.sources.tables import Tables


def test_document_holds_the_page_and_totals(spark, tmp_path):
    root = data_root("sf0.01")
    out = str(tmp_path / "document")
    docs = [json.loads(r.document) for r in
            jobs.low_stock_alert_document(spark, root, company_id=7, days=365, page=2,
                                          per_page=20, out=out).collect()]
    assert len(docs) == 1
    doc = docs[0]
    tables = Tables(spark, root)
    as_of = report_time(spark, tables)
    company = report_company(spark, tables, 7)
    page = alerts.low_stock_alerts(tables, company, as_of, days=365, page=2, per_page=20)
    rows = [r.asDict(recursive=True) for r in page.orderBy("urgency_rank").collect()]
    total = alerts.total_alerts(tables, company, as_of, days=365)
    assert (doc["total_alerts"], doc["page"], doc["per_page"]) == (total, 2, 20)
    assert doc["total_pages"] == -(-total // 20)
    assert [a["product_id"] for a in doc["alerts"]] == [r["product_id"] for r in rows]
    for a, r in zip(doc["alerts"], rows):
        r.pop("urgency_rank")
        assert a == r
    # Every alert carries every field, a missing supplier or stockout estimate as null.
    assert all(set(a) == set(alerts.ALERT_COLUMNS) for a in doc["alerts"])
