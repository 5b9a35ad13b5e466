"""DataFrame-to-DataFrame operators: profiling, duplicates, cleaning, enrichment, lookup,
migration, audiences and identity resolution."""
