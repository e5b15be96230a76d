"""Structured Streaming jobs over folders that files arrive in."""
