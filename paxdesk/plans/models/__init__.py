"""Feature engineering, model training and evaluation."""
