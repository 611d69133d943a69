"""Entity resolution for player IDs and team codes across providers."""
