"""Entity resolution jobs that match names referring to the same city."""
