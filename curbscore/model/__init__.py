"""The demand model as DataFrame transformations, with no I/O."""
