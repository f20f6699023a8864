"""Machine learning models trained on user choices and feedback."""
