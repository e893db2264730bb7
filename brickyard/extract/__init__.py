"""Field definitions and parsers for each page type."""
