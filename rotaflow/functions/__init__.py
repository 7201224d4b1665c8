"""Column-expression builders for cleaning text, names, dates and lists."""
