"""DataFrame transformations. They reference no paths and write no output."""
