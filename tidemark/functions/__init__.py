"""Column-level building blocks: hashing, JSON text editing, timestamps, text."""
