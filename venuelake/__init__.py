"""Club-listing snapshot jobs on Spark: ingest, version, clean, model, test and measure."""
