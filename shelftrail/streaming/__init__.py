"""Incremental jobs that process the available data, stop, and resume from there on the next run."""
