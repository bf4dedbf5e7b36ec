"""End-to-end jobs, one module per data domain. Paths, tables and settings are passed as arguments."""
