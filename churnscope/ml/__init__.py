"""Churn models on MLlib: preparation, metrics, tuning and storage."""
