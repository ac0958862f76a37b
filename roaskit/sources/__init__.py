"""Readers and writers: raw tables, landed CSV lines and files, zone tables."""
