"""Model evaluation based on logged scores."""
