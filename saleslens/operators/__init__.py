"""Line-level operators: joins that survive skew, global ordering, and the seven enrichment steps."""
