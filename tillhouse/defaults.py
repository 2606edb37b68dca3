"""Defaults that keep runs reproducible. Every job that uses one exposes it as a parameter."""

from datetime import date

AS_OF = date(2024, 12, 31)
SEED = 42

# Models are trained on orders before this date and score orders on or after it.
TRAINING_END = date(2024, 1, 1)
