"""Risk models: scoring with stored models, training, comparison and retraining."""
