"""File-based storage for job outputs. Stored data is never overwritten or deleted."""
