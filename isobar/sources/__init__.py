"""Readers for the pipeline's tables and the forecast-service fetch job."""
