"""Generic DataFrame operators: ordered-sequence helpers, top-k, joins and aggregates."""
