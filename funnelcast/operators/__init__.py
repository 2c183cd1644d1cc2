"""DataFrame operators: aggregates, joins, windows and rankings."""
