"""Batch jobs that load and rebuild warehouse tables."""
