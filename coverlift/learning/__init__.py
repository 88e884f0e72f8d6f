"""Data splitting, feature encoding, training, evaluation and explanation for the propensity models."""
