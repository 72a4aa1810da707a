"""Streaming versions of the lake jobs, and monitors for the upload pipeline."""
