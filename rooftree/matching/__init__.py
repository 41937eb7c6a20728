"""Entity resolution and similarity search without all-pairs comparison."""
