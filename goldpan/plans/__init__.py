"""Reusable DataFrame patterns for scalable plans: checkpointing, size-checked broadcasts, ranking and row numbering."""
