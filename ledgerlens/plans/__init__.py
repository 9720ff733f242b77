"""Whole runs composed from the operators, and one entry point per query."""
