"""Skew-resistant DataFrame transformations that stay balanced even when one key accounts for a third of the rows."""
