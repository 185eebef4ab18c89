"""Source-to-target reconciliation of migrated data."""
