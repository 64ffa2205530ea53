"""DataFrame -> DataFrame steps: layers, aggregates, windows, joins, dashboard tables and checks."""
