"""Table operators: cleaning, aggregation and ranking, trends, profiles,
data-quality reports and the curated period table."""
