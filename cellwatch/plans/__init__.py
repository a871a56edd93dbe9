"""Physical-plan choices: size-checked broadcasts, skew-safe sequencing, persistence."""
