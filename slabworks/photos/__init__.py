"""Slab photo processing: current photo per URL, colour extraction and duplicate detection."""
