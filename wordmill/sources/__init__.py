"""Readers for the corpus tables, raw JSON Lines feeds and stored vectors."""
