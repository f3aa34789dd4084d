"""ledgerlens: general-ledger analytics on Spark.

Loads raw JSON accounting reports, normalizes them into ledger lines, computes
monthly KPIs from an extensible metric catalogue, flags anomalous KPI-months,
traces each anomaly to the counterparties and lines behind it, and assembles
month views and Turkish/English executive reports.

Every operator is a DataFrame -> DataFrame transformation over all companies
and months at once; restricting to one company or month is a filter.
"""

__version__ = "0.1.0"
