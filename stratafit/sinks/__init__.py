"""Writers for rating text files and dense matrices."""
