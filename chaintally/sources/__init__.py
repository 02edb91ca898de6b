"""Data sources and sinks: input tables, landing directories, stores and scratch space."""
