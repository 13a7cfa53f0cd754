"""Audits and data quality tests for staging and the review-to-product join."""
