"""Readers and writers for tables, sequence files, PAF, SAM and the stored index."""
