"""Lightweight models trained on the archive: distilled scoring, calibration, forecasting and topic discovery."""
