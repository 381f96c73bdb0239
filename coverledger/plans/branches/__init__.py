"""Branch reports: rankings, profit, target attainment, name audits and per-branch exports."""
