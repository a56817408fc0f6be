"""Persisted tables maintained through incremental loads."""
