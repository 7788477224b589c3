"""Data sources and sinks: archives, message feeds, stored tables and scratch space."""
