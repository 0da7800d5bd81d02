"""Scoring and evaluation of the saved models."""
