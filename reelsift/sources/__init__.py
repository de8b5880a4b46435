"""Readers for input tables and files, and writers for intermediate and published results."""
