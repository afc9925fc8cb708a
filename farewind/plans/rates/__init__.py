"""Exchange rate time series."""
