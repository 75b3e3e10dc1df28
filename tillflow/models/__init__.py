"""Models for fraud scoring, anomaly detection, user segmentation and volume forecasting."""
