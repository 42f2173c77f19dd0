"""Batch jobs that write to a store: individual steps, the daily rebuild and report publishing."""
