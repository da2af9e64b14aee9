"""Cross-validation, grid search and search log analysis."""
