"""Production reports built from Silver trips, for metrics the daily marts cannot provide."""
