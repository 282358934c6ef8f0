"""Dashboards, exports, run summaries and the load tests that feed the cost dashboard."""
