"""Publish photos to an object store and reconcile the store with the catalog."""
