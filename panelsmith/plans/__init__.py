"""End-to-end plans: the model build and refresh, the loaders, scheduled
runs and feed monitoring."""
