"""Data sources and sinks: file storage, catalog tables, the listing service and the search index."""
