"""Word counts over free text."""
