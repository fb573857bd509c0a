"""DataFrame operators: profiling, cleaning, metrics, reports, zones, revisions, quantiles."""
