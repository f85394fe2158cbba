"""Graph algorithms as joins and aggregations. Adjacency lists are never collected, so high-degree nodes are safe."""

from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, zeroifnull

from playmart.operators.joins import splittable_join
from playmart.sources.scratch import leaves_only_result, materialize, create_local_df

STEPS_PER_CHECKPOINT = 5
# First-pass merges require twice the expected edge weight; otherwise every node would merge into the largest hub.
INITIAL_RESOLUTION = 2


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    minima = edges.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return splittable_join(edges, minima, ["parent"], "left").selectExpr(
        "child", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    minima = edges.groupBy("child").agg(F.min("parent").alias("least"))
    joined = splittable_join(edges, minima, ["child"])
    return joined.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    roles = edges.selectExpr(
        "stack(2, child, 1, parent, 0) AS (node, is_child)"
    ).groupBy("node")
    return (
        roles.agg(expr("max(is_child) = 1 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


@leaves_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for linked nodes, omitting each component's minimum node, which is its ID.

    `links` is a two-column edge list. Alternates large-star and small-star steps (Kiveris et al., SoCC 2014), so
    the number of iterations is logarithmic in the length of a chain.
    """
    edges = links.toDF("one", "two").filter("one <> two")
    edges = materialize(
        edges.selectExpr(
            "greatest(one, two) AS child", "least(one, two) AS parent"
        ).distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


@leaves_only_result
def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return (node, score) after `iterations` PageRank steps over distinct `nodes` and (source, target, weight) links.

    Uniformly distributed rank mass, from teleportation and dangling nodes, is assigned to a virtual hub node with
    a null ID. A node's score is its own mass plus an equal share of the hub's. Each iteration therefore needs only
    one join and one aggregation, without collecting a total to the driver.
    """
    nodes = nodes.toDF("source")
    links = links.toDF("source", "target", "weight")
    num_nodes = max(nodes.count(), 1)
    hub = create_local_df(nodes.sparkSession, [(None,)], f"source {nodes.dtypes[0][1]}")

    out_weights = links.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edges = splittable_join(links, out_weights, ["source"]).selectExpr(
        "source", "target", "weight / outflow AS share"
    )
    edges = edges.union(
        nodes.join(out_weights, "source", "left_anti").selectExpr(
            "source", "NULL", "1D"
        )
    )
    mean_shares = edges.groupBy("target").agg(
        (F.sum("share") / num_nodes).alias("share")
    )
    hub_edges = mean_shares.selectExpr("NULL AS source", "target", "share")
    edges = materialize(
        edges.union(hub_edges).union(hub.selectExpr("source", "source", "0D"))
    )

    ranks = hub.withColumn("held", lit(1.0))
    teleport = when(col("target").isNull(), 1 - damping).otherwise(0.0)
    new_rank = (F.sum(col("held") * col("share")) * damping + teleport).alias("held")
    for iteration in range(1, iterations + 1):
        ranks = (
            splittable_join(edges, ranks, ["source"])
            .groupBy("target")
            .agg(new_rank)
            .toDF("source", "held")
        )
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = materialize(ranks)
    base_score = ranks.filter("source IS NULL").first()["held"] / num_nodes
    scored = nodes.join(ranks, "source", "left")
    return scored.select(
        col("source").alias("node"), (zeroifnull("held") + base_score).alias("score")
    )


def _modularity(graph: DataFrame, total_weight: float) -> float:
    per_group = graph.groupBy("one").agg(
        expr("sum(if(one = two, weight, 0)) AS inside"), expr("sum(weight) AS degree")
    )
    return per_group.agg(
        F.sum(col("inside") / total_weight - (col("degree") / total_weight) ** 2)
    ).first()[0]


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping step on (group, target) rows, adding the target's own target as `beyond`."""
    joined = splittable_join(
        pointers, pointers.toDF("target", "beyond"), ["target"], "left"
    )
    return joined.withColumn("beyond", coalesce("beyond", "target"))


def _find_community_merges(graph: DataFrame, null_model_scale: float) -> DataFrame:
    """Return (group, target) for each community that merges into another in this pass.

    Each community points to the neighbour whose edge weight most exceeds `null_model_scale` times the product of
    their degrees. If two point to each other, the smaller ID becomes a root. Communities within two hops of a root
    merge into it, including the intermediate community.
    """
    degrees = graph.groupBy("one").agg(F.sum("weight").cast("double"))
    gains = graph.filter("one <> two")
    for endpoint in ("one", "two"):
        gains = splittable_join(
            gains, degrees.toDF(endpoint, f"degree_{endpoint}"), [endpoint]
        )
    gains = gains.withColumn(
        "gain", col("weight") - col("degree_one") * col("degree_two") * null_model_scale
    )
    best = (
        gains.filter("gain > 0").groupBy("one").agg(F.max(struct("gain", "two"))["two"])
    )
    pointers = _follow_pointers(materialize(best.toDF("group", "target"))).filter(
        "beyond <> group OR target < group"
    )
    pointers = pointers.select("group", "target")
    two_hop = _follow_pointers(pointers).selectExpr("group", "beyond AS target")
    return splittable_join(
        two_hop, pointers.selectExpr("group AS target"), ["target"], "left_anti"
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = splittable_join(df, merges.toDF(column, "target"), [column], "left")
    return joined.withColumn(column, coalesce("target", column)).drop("target")


@leaves_only_result
def modularity_communities(
    links: DataFrame, min_relative_gain: float = 0.01
) -> DataFrame:
    """Return (node, degree, community) for undirected (one, two, weight) links by greedy modularity maximization.

    Communities merge only along edges, so each one is connected. Each pass runs on the contracted graph of the
    current communities, which shrinks quickly. A pass that would lower the modularity is discarded.
    """
    both_directions = "stack(2, one, two, two, one) AS (one, two)"
    graph = materialize(
        links.toDF("one", "two", "weight").selectExpr(both_directions, "weight")
    )
    members = graph.groupBy(col("one").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    members = members.withColumn("community", col("node"))
    total_weight = graph.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return members

    modularity = _modularity(graph, total_weight)
    for resolution in chain([INITIAL_RESOLUTION], repeat(1)):
        merges = materialize(_find_community_merges(graph, resolution / total_weight))
        relabelled = _relabel(_relabel(graph, "one", merges), "two", merges)
        contracted = materialize(
            relabelled.groupBy("one", "two").agg(F.sum("weight").alias("weight"))
        )
        gain = _modularity(contracted, total_weight) - modularity
        if gain > 0:
            graph = contracted
            members = _relabel(members, "community", merges)
            modularity = modularity + gain
        if resolution == 1 and gain <= min_relative_gain * abs(modularity):
            break
    return members
