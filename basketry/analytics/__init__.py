"""Dashboard metrics and shopper, basket and product analyses over the star schema."""
