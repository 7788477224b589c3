"""Batch jobs that write output. Jobs that maintain a stored table are idempotent."""
