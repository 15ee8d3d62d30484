"""Data sources and storage: schemas, JSON Lines parsing, file system paths and the catalog."""
