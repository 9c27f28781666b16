"""Readers for source files and tables, and atomic writers for results."""
