"""Models that are trained on user behavior, saved, and loaded for inference."""
