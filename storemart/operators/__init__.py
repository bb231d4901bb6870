"""DataFrame-to-DataFrame operators of the ingestion, enrichment and mart jobs."""
