"""Query plan building blocks that stay parallel under data skew, shared by all operators."""
