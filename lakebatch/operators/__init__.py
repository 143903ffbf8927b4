"""Reusable DataFrame operators: event de-duplication, top-k, sessions, graphs, sketches."""
