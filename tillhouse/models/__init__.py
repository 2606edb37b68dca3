"""Predictive models trained on warehouse data. Training data is aggregated before any iterative fitting."""
