"""Readers of the wide panel table and of uploaded files."""
