"""Row-level column functions for text processing that require no shuffle."""
