"""DataFrame-to-DataFrame building blocks: rankings, aggregates, windows, joins, skew."""
