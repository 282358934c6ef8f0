"""Data quality reports and profiling for application data."""
