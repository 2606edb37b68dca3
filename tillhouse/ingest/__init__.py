"""Ingestion of the flat sales feed: parsing, validating and staging its records."""
