"""Structured Streaming queries and their shared configuration and supervision."""
