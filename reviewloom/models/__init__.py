"""Models trained on the curated tables, with a holdout set where ground truth is available."""
