"""The fitness star schema: calendar, export, data quality checks and statistics."""
