"""Jobs that validate and analyse the temperature time series."""
