"""Input tables and record streams."""
