"""Models trained on the play history."""
