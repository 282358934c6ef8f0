"""Data preparation for model training: splits, folds, imputation and encoding."""
