"""Models trained on the completion history."""
