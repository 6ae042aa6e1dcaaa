"""DataFrame-to-DataFrame transformations. They do not depend on storage paths or create a SparkSession."""
