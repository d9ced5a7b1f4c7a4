"""Readers and writers: raw extracts, headed CSV, stage tables."""
