"""Input table readers, output writers, and shared scratch storage."""
