"""Readers with declared schemas for the rating log, catalogue and requests."""
