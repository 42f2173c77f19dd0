"""Ratings, forecasts and other models fitted to the box scores."""
