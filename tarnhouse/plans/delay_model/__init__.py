"""Departure delay model: data preparation, features, training, tuning and scoring."""
