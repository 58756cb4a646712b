"""Read input tables and extract files, and write outputs, on any Hadoop file system."""
