"""Models fitted on the gold tables with Spark aggregates and MLlib. Only parameters are collected to the driver."""
