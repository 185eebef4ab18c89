"""Column expressions for the text, paths, dates, JSON and file content found in an estate."""
