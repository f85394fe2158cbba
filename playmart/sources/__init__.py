"""Storage I/O for raw files, recorded feeds, warehouse tables and scratch space."""
