"""Sales agent (POS) analytics: activity, importance, losses and network connections."""
