"""routebook: field-sales and distribution analytics on Spark.

The package turns a back-office snapshot (reps, outlets, visits, orders, stock
ledger, deliveries, invoices) and the raw API request log into reports, KPIs,
ledger balances, data-quality findings and per-request verdicts, all as
DataFrame operators that Catalyst plans and Spark distributes.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
