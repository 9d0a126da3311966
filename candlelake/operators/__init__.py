"""Table operators: cleaning, indicators, analyses, ingestion replay and record tables."""
