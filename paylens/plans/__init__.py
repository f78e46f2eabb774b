"""Batch jobs and pipeline steps."""
