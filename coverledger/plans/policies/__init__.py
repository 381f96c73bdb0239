"""Load raw policy exports into the reporting table and maintain its data quality."""
