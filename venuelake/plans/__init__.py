"""The jobs: each a function of (spark, data_dir) composed from the operators."""
