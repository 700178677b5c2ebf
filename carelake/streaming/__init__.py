"""Structured Streaming: message decoding, stream Bronze, watermarked sliding-window statistics and sinks."""
