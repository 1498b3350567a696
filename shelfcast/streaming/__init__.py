"""Incremental processing: file stream sources, streaming sinks and batch merges."""
