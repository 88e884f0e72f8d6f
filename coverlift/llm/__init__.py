"""Text corpus preparation for language model training. Nothing else in the library depends on this package."""
