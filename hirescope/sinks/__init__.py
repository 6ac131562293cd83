"""Writing marts, lake folders and keyed tables."""
