"""Ingest supplier catalog CSV files into the food and exercise dimensions."""
