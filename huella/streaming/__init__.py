"""Structured Streaming: applying Climate Trace deliveries as they land."""
