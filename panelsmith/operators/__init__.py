"""Relational operators over comic tables: deduplication, cleaning, joins,
aggregates, top-k reports and data-quality checks."""
