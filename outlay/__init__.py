"""Outlay: load, clean, audit and analyse published payment ledgers with Spark."""

__version__ = "0.1.0"
