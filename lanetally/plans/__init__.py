"""Jobs that load and refresh the reporting tables."""
