"""End-to-end jobs that chain the operators: entries, datasets, models and predictions."""
