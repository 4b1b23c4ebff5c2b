"""Readers and writers for input tables, text files, CSV reports and job output tables."""
