"""Storage access for the landing folder, the lake, the warehouse and the feeds."""
