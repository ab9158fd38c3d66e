"""Readers for landing tables and raw text files, and the Avro sink."""
