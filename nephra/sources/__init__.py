"""Readers and writers for raw files, typed tables, lab deliveries and saved splits."""
