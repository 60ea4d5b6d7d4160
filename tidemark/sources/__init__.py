"""Readers of input tables and event files, and the versioned state table."""
