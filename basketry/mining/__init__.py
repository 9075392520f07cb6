"""Pattern mining: market basket analysis, sequential patterns and user similarity."""
