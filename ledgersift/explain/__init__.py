"""Model explainability: Shapley values, decision rules and feature importance."""
