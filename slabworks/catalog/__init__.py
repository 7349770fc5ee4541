"""Read, merge and repair operations for the three keyed catalog tables."""
