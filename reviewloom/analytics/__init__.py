"""Dashboard reports on the catalogue, prices, trends, reviewers, text and networks."""
