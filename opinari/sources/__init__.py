"""Readers and writers of review, dump and marketplace tables."""
