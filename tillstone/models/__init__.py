"""Models trained on the feature views."""
