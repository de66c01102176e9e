"""Readers and writers for table directories, HTML pages, CSV and JSON files, and versioned serving tables."""
