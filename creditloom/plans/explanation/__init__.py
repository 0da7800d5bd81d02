"""Explainability for the saved models and their scores."""
