"""Readers for tables, landed files, CSV exports and XML documents."""
