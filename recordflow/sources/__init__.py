"""I/O for input tables, maintained tables, text files, inboxes, archives and the object store."""
