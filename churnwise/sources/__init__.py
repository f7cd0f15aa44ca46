"""Table readers and writers, JSON request parsing and model bundles."""
