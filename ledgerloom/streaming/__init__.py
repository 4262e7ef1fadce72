"""Structured Streaming versions of the jobs, for tables that grow by appended files."""
