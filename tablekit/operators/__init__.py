"""DataFrame operators: ordering, reshaping, joins, aggregation, sets and quality checks."""
