"""The star schema and the jobs that load it."""
