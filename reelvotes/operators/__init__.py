"""DataFrame transformations: reusable operators, analyses and report tables."""
