"""How much work Spark puts into a query or an action."""


def plan_of(frame) -> str:
    """The physical plan of a query."""
    return frame._jdf.queryExecution().executedPlan().toString()


def jobs_of(spark, action) -> int:
    """Number of Spark jobs that an action takes; each shuffle is one of its own."""
    group = f"counted-{id(action)}"
    spark.sparkContext.setJobGroup(group, "counted by a test")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
