"""Training, tuning, persistence, scoring and explainability for approval models."""
