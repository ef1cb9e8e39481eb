"""Table-to-table operators: filters, joins, derived columns, aggregates, rankings."""
