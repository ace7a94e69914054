"""Domain-agnostic, skew-safe DataFrame operators. None collects all rows for a key in a single task."""
