"""Opponent-adjusted team ratings and predictions."""
