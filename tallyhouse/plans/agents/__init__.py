"""Sales agent analytics: performance, discounts, collaboration and name spelling variants."""
