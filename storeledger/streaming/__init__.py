"""Continuously maintained results over file streams of the raw tables."""
