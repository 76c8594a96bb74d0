"""Batch jobs that combine operators and write to the store in a safe order."""
