"""Operators for workloads where plain Spark would bottleneck on a single task or a hot key."""
