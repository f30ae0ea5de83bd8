"""I/O for input files, JSON messages, feeds, keyed tables and temporary storage."""
