"""Data quality checks for raw files, staging tables and star schema keys."""
