"""PySpark jobs that load, clean, merge and analyse police records of traffic crashes."""

__version__ = "0.1.0"
