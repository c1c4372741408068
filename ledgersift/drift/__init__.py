"""Data and score drift detection against a model's training baseline."""
