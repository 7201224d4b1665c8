"""Readers: roster tables, sheet exports, legacy documents and flat exports."""
