"""Readers and writers: source tables, the lake's layered tables, landed polls,
boundary documents and the relational copy."""
