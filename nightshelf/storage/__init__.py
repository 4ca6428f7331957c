"""Storage for intermediate results and state between runs, on any Hadoop-compatible file system."""
