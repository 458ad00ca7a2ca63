"""Models trained on usage data. Features are built in Spark; only model-sized results are collected to the driver."""
