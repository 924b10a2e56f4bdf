"""Dialer analytics on Spark: attempt facts, exhaustion curves, tiers and seating."""
