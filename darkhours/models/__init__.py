"""Risk models: train/test splitting, training, evaluation, registration and scoring."""
