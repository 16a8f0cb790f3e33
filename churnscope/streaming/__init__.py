"""Structured Streaming jobs: landing, monitoring, scoring and store-fed dashboards."""
