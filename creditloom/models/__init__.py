"""Credit default models: training with MLlib, persistence, and batch and streaming inference."""
