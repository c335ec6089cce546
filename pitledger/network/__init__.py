"""Graph analysis of haul areas. Trips are aggregated into edges (legs) before any iteration."""
