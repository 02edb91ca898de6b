"""Restartable multi-step jobs that publish their tables to a store."""
