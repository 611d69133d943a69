"""Ratings, expected points and machine learning models."""
