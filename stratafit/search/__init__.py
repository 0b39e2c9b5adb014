"""Top-k search between two large sets of vectors without scoring every pair."""
