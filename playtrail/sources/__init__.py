"""I/O for landed feed pages, versioned tables and scratch storage."""
