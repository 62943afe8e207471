"""DataFrame transformations, independent of storage paths. They accept any table with the required columns."""
