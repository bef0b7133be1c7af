"""Structured Streaming jobs for the append log and the views report."""
