"""General-purpose DataFrame operators that avoid sending a hot key to a single task."""
