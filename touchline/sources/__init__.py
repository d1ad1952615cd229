"""Readers and writers: warehouse tables, landed feed files, CSV and JSON Lines."""
