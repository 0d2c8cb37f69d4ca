"""Reading raw sources and writing star tables."""
