"""Attendance forecasting with strict out-of-time evaluation: models are never trained on their test season."""
