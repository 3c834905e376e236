"""Jobs that read inputs, run operators and store results: ETL, warehouse, reloads."""
