"""Preparing text corpora for language models: one module for each operation."""
