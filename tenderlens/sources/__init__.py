"""Readers for the input tables, the raw lake, zip archives and the portal's CSV dialect."""
