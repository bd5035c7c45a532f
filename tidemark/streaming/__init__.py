"""Incremental refresh of the merged history and monthly series from new files."""
