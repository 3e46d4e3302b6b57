"""Batch ETL pipeline stages: extract, land, clean, merge and publish."""
