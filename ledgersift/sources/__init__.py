"""I/O for raw exports, delivered files, output tables and shared scratch space."""
