"""Core utilities that keep the data volume per task bounded regardless of skew."""
