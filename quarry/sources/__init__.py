"""Readers and writers for files, databases and raw text exports."""
