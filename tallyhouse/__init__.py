"""Cleaning, reporting and planning jobs for layoff, staff and fitness-coaching data on Spark."""

__version__ = "0.3.0"
