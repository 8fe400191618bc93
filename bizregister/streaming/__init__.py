"""Structured Streaming jobs over the register change feed."""
