"""Output writers. Every run adds a new version to its output directory; nothing is overwritten."""
