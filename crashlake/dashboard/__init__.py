"""Dashboard metrics: chart definitions, filters and serving tables."""
