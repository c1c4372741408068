"""Scoring documents for quality and toxicity by co-training on content and page metadata."""
