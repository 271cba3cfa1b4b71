"""Readers and writers for text feeds, level folders, reports and stored tables."""
