"""Readers for raw feeds and the stored-table handle."""
