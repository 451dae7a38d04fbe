"""Readers and writers: text files, CSV, topics and stored tables."""
