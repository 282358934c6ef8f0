"""Model training, tuning and diagnostics."""
