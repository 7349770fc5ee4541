"""Header validation, reading and writing for wide CSV exports."""
