"""Training, persistence and inference for the forecast models."""
