"""I/O for reading raw extracts and for saving and loading derived tables."""
