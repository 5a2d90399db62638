"""Scoring of what-if requests with saved models."""
