"""DataFrame transformations. Fitted state is always represented as a table."""
