"""Readers and writers for the tables and folders the jobs use."""
