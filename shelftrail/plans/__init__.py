"""Scheduled jobs: daily refresh, gated build and maintenance."""
