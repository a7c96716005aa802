"""Ratings, graph scores and predictive models trained on the match table."""
