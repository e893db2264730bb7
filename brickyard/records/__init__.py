"""Conversions of flat and complex records between their typed, JSON and published forms."""
