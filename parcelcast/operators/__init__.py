"""DataFrame operators and ML stages: projections, joins, cleaning, encoding,
numbering, splitting, profiling, tree models and error metrics."""
