"""Readers, writers and stored tables on any Hadoop-compatible file system."""
