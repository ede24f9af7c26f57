"""End-to-end batch jobs. Each takes a SparkSession and paths, and returns a `jobs.Report`."""
