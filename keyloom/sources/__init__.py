"""Readers and writers for the text and table formats."""
