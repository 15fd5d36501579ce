"""Execution plumbing: scratch workspace, snapshots, sorted per-key folds."""
