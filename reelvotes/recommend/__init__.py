"""Count-based recommenders and their offline evaluation."""
