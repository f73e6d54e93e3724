"""Data quality checks on the inputs that explain missing, duplicate or anomalous scores."""
