"""Readers and writers: input tables, page archives, batch files, exports, stored tables."""
