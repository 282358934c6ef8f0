"""Ingestion of deliveries, messages and applications into fact and feature tables."""
