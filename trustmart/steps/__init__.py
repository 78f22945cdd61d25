"""Individual pipeline steps, for inspecting the effect of one rule on real extracts."""
