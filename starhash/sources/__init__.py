"""Data sources and storage: input tables, CDR files and versioned tables."""
