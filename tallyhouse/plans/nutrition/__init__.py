"""Nutrition: the meal view and the reports behind the nutrition dashboard."""
