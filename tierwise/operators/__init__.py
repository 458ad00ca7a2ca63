"""Reusable DataFrame transformations that keep group sizes bounded regardless of any user's event count."""
