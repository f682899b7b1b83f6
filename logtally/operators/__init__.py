"""DataFrame operators: enrichment, counters, windows, reports, topic health, joins and views."""
