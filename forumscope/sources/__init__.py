"""Readers for input tables and CSV exports, and storage for results."""
