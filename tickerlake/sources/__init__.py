"""Readers of the stored tables, API responses, the quote topic and the landing area."""
