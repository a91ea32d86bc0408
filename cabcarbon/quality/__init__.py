"""Data quality for trips: audits, profiling, duplicate detection and reconciliation."""
