"""Warehouse jobs for ingesting source data and building and maintaining the star schema."""
