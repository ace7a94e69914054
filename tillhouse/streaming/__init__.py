"""Structured Streaming jobs that keep warehouse tables up to date without dropping late-arriving rows."""
