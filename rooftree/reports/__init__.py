"""Market reports on the star schema."""
