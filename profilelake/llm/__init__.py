"""Training-data preparation: reading web archives, cleaning, deduplicating, mixing and packing."""
