"""K-means clustering of staff and cases by activity profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.codes import Activity
from labtrail.mining.traces import activity_bit
from labtrail.operators.kmeans import fit_centroids, nearest_centroid
from labtrail.workspace import materialize


def cluster_staff_roles(
    log: DataFrame, num_clusters: int = 6, min_events: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster users with at least ``min_events`` events by the share of each activity in their work."""
    shares_sql = ", ".join(
        f"count_if(event_name = {activity}) / count(*)" for activity in Activity
    )
    users = materialize(
        log.filter("username IS NOT NULL")
        .groupBy("username")
        .agg(F.expr("count(*) AS events"), F.expr(f"array({shares_sql}) AS profile"))
        .filter(f"events >= {min_events:d}"),
        "users",
    )
    centroids = fit_centroids(users, "profile", num_clusters, seed)
    return users.select(
        "username", "events", nearest_centroid("profile", centroids).alias("role")
    )


def cluster_cases(log: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Cluster cases by their set of activities, so that each cluster can be mined separately."""
    flags_sql = ", ".join(
        f"double(getbit(visited, {index}))" for index in range(len(Activity))
    )
    activity_masks = (
        log.filter("requisitionid IS NOT NULL")
        .groupBy("requisitionid")
        .agg(F.expr(f"bit_or({activity_bit('event_name')}) AS visited"))
    )
    cases = materialize(activity_masks, "cases").selectExpr(
        "*", f"array({flags_sql}) AS profile"
    )
    centroids = fit_centroids(cases, "profile", num_clusters, seed)
    cluster = nearest_centroid("profile", centroids).alias("cluster_no")
    return cases.select(
        "requisitionid", F.expr("bit_count(visited) AS activities"), cluster
    )
