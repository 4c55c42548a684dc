"""Readers and writers for panels, catalogs, tree tables and saved results."""
