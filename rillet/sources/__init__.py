"""Readers for landed files, tables and message topics, batch and streaming."""
