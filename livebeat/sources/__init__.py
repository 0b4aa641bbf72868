"""Readers and writers of the raw inputs and stored tables."""
