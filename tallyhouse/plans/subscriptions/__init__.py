"""Subscription analytics: active counts, retention and monthly recurring revenue."""
