"""Spark ML models and duplicate patient scoring."""
