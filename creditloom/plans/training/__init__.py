"""Training, comparison and feature selection for credit default models."""
