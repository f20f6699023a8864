"""Body progress: the measurement view and reports for the progress dashboard."""
