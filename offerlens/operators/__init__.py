"""Campaign analytics implemented as DataFrame transformations."""
