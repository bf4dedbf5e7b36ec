"""Readers and writers for text, delimited records, JSON Lines, table files, databases and wide-column tables."""
