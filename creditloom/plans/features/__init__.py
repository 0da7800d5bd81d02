"""Feature engineering: build the feature table with one row per applicant."""
