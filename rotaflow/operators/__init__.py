"""DataFrame -> DataFrame jobs over roster tables."""
