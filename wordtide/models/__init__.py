"""Models trained on word counts."""
