"""Listening-history business logic, implemented as DataFrame transformations."""
