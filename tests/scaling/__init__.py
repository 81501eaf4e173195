"""Scalability tests that measure job shuffle volume and memory use on small tables."""
