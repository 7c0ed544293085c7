"""Readers for the raw exports and the app's stored documents."""
