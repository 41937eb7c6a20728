"""Models trained on warehouse data: prices, property types, market segments, listing volumes and a price index."""
