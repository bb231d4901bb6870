"""Readers: table folders, landing folders, databases."""
