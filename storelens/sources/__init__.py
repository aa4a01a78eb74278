"""Table readers and writers, and parsers of staged sales lines and review documents."""
