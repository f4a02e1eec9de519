"""Generic operators: table reshaping, joins to lookups, data-quality checks, graph rank."""
