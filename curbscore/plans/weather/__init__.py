"""Jobs that process the weather response log."""
