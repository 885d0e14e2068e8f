"""Readers for the raw tables and the raw CSV delivery lines."""
