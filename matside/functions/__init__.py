"""Column expressions for text, links, dates, results and running aggregates."""
