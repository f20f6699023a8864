"""Coaching views that combine nutrition, training and body measurement data."""
