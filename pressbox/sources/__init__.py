"""Readers and writers for the landing area, the lake tables and shared scratch space."""
