"""The warehouse model: dimensions, fact loads, builds, reports and checks."""
