"""Jobs that process the population list and the tourism feed."""
