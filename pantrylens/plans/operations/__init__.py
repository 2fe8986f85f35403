"""Operational warehouse jobs: source validation, event loading and table publishing."""
