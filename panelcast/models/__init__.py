"""Forecasting models as Spark jobs: per-series ARIMA, a global boosted-tree
regressor and a global sequence (LSTM) regressor."""
