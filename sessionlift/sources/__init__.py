"""Readers and writers for input tables, CSV files, raw lines and checkpoints."""
