"""Scoring and explainability for saved models."""
