"""Reading, creating, evolving, exporting and backing up the stored tables."""
