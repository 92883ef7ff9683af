"""Clean, enrich and analyse fan-engagement events with PySpark."""
