"""Readers for raw tables and export files, and writers for results."""
