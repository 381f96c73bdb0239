"""Reports on relationship managers and other staff: pay vs. sales, efficiency, trends and ids."""
