"""Maintenance jobs that keep warehouse tables correct when data arrives late, is redelivered or is withdrawn."""
