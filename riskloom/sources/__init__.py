"""Readers and writers for input tables, incoming CSV files, output tables and reports."""
