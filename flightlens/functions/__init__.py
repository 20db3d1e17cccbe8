"""Column expressions shared by the operators: time text, zones, delays, text search and row numbering."""
