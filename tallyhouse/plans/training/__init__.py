"""Training: the set-level view and the reports behind the training dashboard."""
