"""DataFrame-to-DataFrame transformations that write only to scratch tables."""

IMAGE_KEY = ["bucket_name", "object_key"]
