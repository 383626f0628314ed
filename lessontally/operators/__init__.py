"""DataFrame transformations with no side effects other than materializing intermediate results."""
