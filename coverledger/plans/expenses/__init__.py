"""Branch operating expenses: the cost table, its audits and its breakdowns."""
