"""Readers for input tables and files, and parsers that convert raw text to typed rows."""
