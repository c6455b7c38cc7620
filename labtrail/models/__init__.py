"""Prediction, forecasting and clustering models trained on the laboratory's historical data."""
