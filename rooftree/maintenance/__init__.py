"""Keep derived tables up to date and repair warehouse data."""
