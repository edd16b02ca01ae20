"""General DataFrame operators: aggregation, ranking, time series, quality
audits and sketches. Each takes and returns DataFrames."""
