"""Spark ML models for forecasting, risk scoring and segmentation, trained on all eligible rows."""
