"""Hotel-stay ETL and analytics on Spark.

The package reads guest, room and stay landing tables, checks their quality,
builds the stay fact table under two rule sets (the set-based "worksheet"
rules and the row-by-row "script" rules), upserts it with an audit trail and
computes daily KPIs and reports.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own functions.
"""

__all__ = ["session", "schemas"]
