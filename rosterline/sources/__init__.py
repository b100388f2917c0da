"""Declared table schemas, readers for delivered files, and the snapshot store."""
