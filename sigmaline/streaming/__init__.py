"""Live detection with Structured Streaming."""
