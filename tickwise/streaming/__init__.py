"""Structured Streaming jobs over landed or live logs."""
