"""Listing page crawling: fetching, card extraction and pagination."""
