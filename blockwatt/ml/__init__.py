"""Training, tuning, explaining and storing the forecasting model with Spark ML."""
