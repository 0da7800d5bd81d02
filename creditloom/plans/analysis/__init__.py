"""Exploratory analysis and screening of the feature table."""
