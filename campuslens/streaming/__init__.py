"""Streaming forms of the swipe merges, with checkpointed state."""
