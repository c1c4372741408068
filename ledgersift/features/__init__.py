"""Declared, behavioural and temporal account features, and their preprocessing for models."""
