"""Staging, the joined view, the eight reporting tables and the curated current tables."""
