"""DataFrame-to-DataFrame operators over many time series at once."""
