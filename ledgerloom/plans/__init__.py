"""The data jobs, each a composition of operators over whole tables."""
