"""Readers for the cohort tables and for SQL dump text."""
