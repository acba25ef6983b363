"""Readers for raw reports in the landing zone, and parsers that convert them to typed rows."""
