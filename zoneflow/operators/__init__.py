"""DataFrame operators: cleaning, batch selection, aggregation, upsert and quality checks."""
