"""Models trained on the ratings. Their parameters are stored as tables, so they scale with the data."""
