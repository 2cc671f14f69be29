"""Column-level building blocks: wire codecs, payload decoding, text formats."""
