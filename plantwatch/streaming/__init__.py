"""Incremental (Structured Streaming) versions of the landing, bronze, silver and gold jobs."""
