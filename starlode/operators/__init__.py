"""Distributed algorithms implemented as DataFrame transformations."""
