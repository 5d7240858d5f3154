"""Readers: quarterly archives and their members, CSV dialects, listing pages."""
