"""Reading landed files and lines, validating them, and writing results."""
