"""Readers for the contact tables and the database source."""
