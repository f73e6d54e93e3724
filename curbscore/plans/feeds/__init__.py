"""Jobs that process the delivered CSV files of the five feeds."""
