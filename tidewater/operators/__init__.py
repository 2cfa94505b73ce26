"""DataFrame operators: running folds, windows, joins, lateness, routing,
repartitioning, top-k and sketches."""
