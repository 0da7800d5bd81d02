"""Column name constants shared across the library."""

KEY = "sk_id_curr"
LABEL = "target"
PROBABILITY = "probability"
REQUEST_KEY = "request_id"
SPLIT = "split_name"
