"""Readers for folders and tables, and atomic writers for results."""
