"""Input readers and table storage on the shared file system."""
