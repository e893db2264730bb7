"""Generic DataFrame operators with no dependency on the real estate domain."""
