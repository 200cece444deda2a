"""Readers and writers for files, message topics and the serving tables."""
