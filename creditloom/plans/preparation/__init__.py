"""Encoding, scaling, splitting and weighting applications for modelling."""
