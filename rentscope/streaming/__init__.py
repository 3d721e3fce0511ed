"""Jobs that read deliveries as streams instead of whole snapshots."""
