"""Text feature extraction, classification and clustering models."""
