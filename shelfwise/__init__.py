"""Inventory analytics on Spark.

Low-stock alerts with sales velocity and reorder suppliers, bulk product onboarding, integrity
audits and delete propagation over an eleven-table multi-tenant inventory model, and analyses
of the stock ledger, bundles and purchase orders, all as DataFrame jobs.
"""

__version__ = "0.1.0"
