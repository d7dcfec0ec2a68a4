"""Readers and writers for the tables and file formats that the jobs exchange."""
