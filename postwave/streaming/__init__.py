"""Structured Streaming: landing folders as a stream, and the landing-to-gold pipeline."""
