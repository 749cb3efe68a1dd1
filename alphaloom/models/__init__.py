"""Train, score and evaluate forecasting models for many time series in one job."""
