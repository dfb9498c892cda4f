"""Reusable DataFrame operators shared by the jobs in ``reelhouse.plans``."""
