"""Cleaning the source extracts into the silver entities."""
