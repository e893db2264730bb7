"""Brickyard turns archived pages of property catalogues into tables of flats and complexes."""

__version__ = "0.1.0"
