"""Layoff reports: raw data audits, cleaning, totals and rankings."""
