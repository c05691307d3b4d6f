"""Kerbline: public-transport vehicle tracking and analytics on Spark."""
