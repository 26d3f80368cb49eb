"""Readers for the landing-zone tables and drop-folder content, and writers."""
