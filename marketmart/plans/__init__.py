"""Star schema, indicators, quality reports, analyses and models."""
