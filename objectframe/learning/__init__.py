"""Machine learning models trained on extracted records."""
