"""Parsing, validation, classification and enrichment of raw activity records."""
