"""Revenue over time and by segment."""
