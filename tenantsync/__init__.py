"""Replicate multi-tenant relational tables with Spark and consolidate them for analytics.

Throughout the package, all tenants' rows for a table are held in one DataFrame with a ``tenant`` column.
This lets a single Spark job process every tenant and distributes large tenants across as many tasks as needed.
"""

TENANT = "tenant"
