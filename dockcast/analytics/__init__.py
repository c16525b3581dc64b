"""Capacity planning reports, data quality audits and search quality metrics."""
