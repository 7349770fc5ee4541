"""Matching of identical or similar slabs across sellers by photo and product name."""
