"""Data quality checks for landed reports and reporting tables. Each returns findings as rows."""
