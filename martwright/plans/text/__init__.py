"""Word counts and other statistics for a text corpus."""
