"""Change logs, histories and merged tables, derived from a series of full reloads."""
