"""Shared folders, scratch storage and atomic writes."""
