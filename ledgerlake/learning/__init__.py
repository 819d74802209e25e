"""Machine learning models trained on bars and trades. Each is fitted, saved, and reloaded for inference."""
