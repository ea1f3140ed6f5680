"""DataFrame transformations, parameterized by column names, days and sizes."""
