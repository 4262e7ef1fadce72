"""Preparing text corpora for language models: cleaning, filtering, coding and search."""
