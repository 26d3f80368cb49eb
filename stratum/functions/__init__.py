"""Column expressions and the probability tails applied to result rows."""
