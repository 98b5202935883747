"""Readers, schemas and writers for the crash extracts."""
