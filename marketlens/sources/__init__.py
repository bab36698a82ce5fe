"""Declared schemas, readers for tables and delimited/JSON/text files, and sinks."""
