"""I/O for input tables, text files, model directories and versioned tables."""
