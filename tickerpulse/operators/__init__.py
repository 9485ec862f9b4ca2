"""DataFrame -> DataFrame jobs: counts, windows, joins, gap walks, quality checks, ingest."""
