"""Ingestion jobs for the drop folder: file discovery, validation and conversion for loading."""
