"""Data quality audits for the downloads and raw records."""
