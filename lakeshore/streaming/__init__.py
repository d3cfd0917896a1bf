"""Structured Streaming: landing streams, streaming refinement and curation."""
