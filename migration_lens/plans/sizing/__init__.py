"""Estate-wide data volumes for migration planning."""
