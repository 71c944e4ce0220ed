"""Reusable DataFrame operators: features, flags, reports, metrics, splits and the model."""
