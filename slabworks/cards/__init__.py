"""Cleaning, rule audits and change tracking across crawls for raw product cards."""
