"""Table, CSV and bucketed-table input and output."""
