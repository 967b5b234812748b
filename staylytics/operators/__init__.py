"""DataFrame operators: deduplication, joins, checks, enrichment, reports."""
