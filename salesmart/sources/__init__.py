"""Readers for the raw sources and the published warehouse."""
