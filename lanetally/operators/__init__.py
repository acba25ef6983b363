"""Shared skew-resistant DataFrame operators that avoid sending a hot key to a single task."""
