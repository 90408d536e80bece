"""Readers for inputs with declared schemas, and writers for tables, exports and reports."""
