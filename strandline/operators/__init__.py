"""DataFrame-to-DataFrame transformations used as the building blocks of every job."""
