"""Read input tables and write output on any file system that Spark supports."""
