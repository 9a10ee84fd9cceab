"""Readers that parse archives, CSV and JSON files and the paginated feed into DataFrames of validated records."""
