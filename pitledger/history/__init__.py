"""Change tracking across runs, derived from full Bronze snapshots identified by ``dt``."""
