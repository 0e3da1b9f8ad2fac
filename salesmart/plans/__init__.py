"""Composed jobs: the warehouse layers and the named reports over a landing root."""
