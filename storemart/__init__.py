"""storemart: retail sales ingestion and analytics on Spark.

Landed CSV drops with drifting headers are validated file by file, conformed
to one canonical sales schema, tracked in an append-only ledger so that batch
and streaming runs can be repeated safely, enriched with the customer, store
and sales-staff dimensions, and aggregated into monthly marts.

Every job is a DataFrame-to-DataFrame function built from Spark's own
operators, so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["schema"]
