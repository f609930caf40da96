"""DataFrame-to-DataFrame operators of the daily time-series pipeline."""
