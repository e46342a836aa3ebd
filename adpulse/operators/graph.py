"""Connected components of the identity graph, and what hangs off them.

Components are found with alternating large-star and small-star rounds
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
each a keyed ``min`` aggregation and a join.  No neighbour list is ever
gathered: the aggregation reduces a hub to one row per task, and the join deals
a hub's edges over many sub-keys and repeats only its minimum.  The rounds
needed grow with the logarithm of the component size, not its diameter.  Each
round's edges are written to the shared work folder, which cuts the lineage
and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from adpulse.operators.joins import join_unique
from adpulse.session import saved


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once as ``(hi, lo)`` with ``hi > lo``; self loops dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
            .distinct())


def with_minimum(pairs: DataFrame, total: int) -> DataFrame:
    """Add ``low``, the smallest ``nbr`` of each row's ``node``; hub nodes are split."""
    low = pairs.groupBy("node").agg(F.min("nbr").alias("low"))
    return join_unique(pairs, low, ["node"], ["nbr"], "inner", total=total)


def _large_star(e: DataFrame, total: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest ID around that node."""
    both = e.select(F.col("hi").alias("node"), F.col("lo").alias("nbr")).unionByName(
        e.select(F.col("lo").alias("node"), F.col("hi").alias("nbr")))
    # Repeated links are left in: the small-star step that always follows
    # aggregates them away and ends with its own distinct, so deduplicating
    # here would only add a shuffle per round.
    return (with_minimum(both, 2 * total).where(F.col("nbr") > F.col("node"))
            .select(F.col("nbr").alias("hi"), F.least("node", "low").alias("lo")))


def _small_star(e: DataFrame, total: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    pairs = e.select(F.col("hi").alias("node"), F.col("lo").alias("nbr"))
    # The smallest neighbour's own row becomes the node's link.
    return (with_minimum(pairs, total)
            .select(F.when(F.col("nbr") == F.col("low"), F.col("node")).otherwise(F.col("nbr"))
                    .alias("hi"), F.col("low").alias("lo"))
            .distinct())


def _saved_edges(e: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """The written edges with their count and an order-independent hash sum.

    Both figures are observed while the edges are written, so they cost no
    extra pass.
    """
    seen = Observation()
    out = saved(e.observe(seen, F.count(F.lit(1)).alias("n"),
                          F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("h")), "edges")
    got = seen.get
    return out, (int(got["n"]), int(got["h"] or 0))


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """Exact set equality of two distinct edge sets of equal size."""
    return b.join(a, ["hi", "lo"], "left_anti").limit(1).count() == 0


def star_forest(edges: DataFrame) -> DataFrame:
    """``[hi, lo]``: every non-minimal vertex linked to its component's smallest ID.

    Rounds run until the edge set no longer changes.  The exact comparison is
    made only when count and hash sum repeat.
    """
    e, mark = _saved_edges(_undirected(edges))
    while mark[0]:
        nxt, next_mark = _saved_edges(_small_star(_large_star(e, mark[0]), mark[0]))
        if next_mark == mark and _same_edges(e, nxt):
            return nxt
        e, mark = nxt, next_mark
    return e


def dense_ids(vertices: DataFrame) -> DataFrame:
    """``[id, vid]``: a long per distinct ID that increases with the ID's order.

    The IDs are range-partitioned and sorted, so ``monotonically_increasing_id``
    (partition index, then position) follows their order; the mapping is
    written once so every later use sees the same numbers.
    """
    ordered = vertices.select("id").distinct().orderBy("id")
    return saved(ordered.withColumn("vid", F.monotonically_increasing_id()), "dense-ids")


def _to_dense(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace both ends of every edge by their longs; hub IDs are split."""
    total = edges.count()
    src = ids.select(F.col("id").alias("src"), F.col("vid").alias("_s"))
    dst = ids.select(F.col("id").alias("dst"), F.col("vid").alias("_d"))
    half = join_unique(edges, src, ["src"], ["dst"], "inner", total=total)
    return (join_unique(half, dst, ["dst"], ["_s"], "inner", total=total)
            .select(F.col("_s").alias("src"), F.col("_d").alias("dst")))


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         compact: bool | None = None) -> DataFrame:
    """``[id, component]``: each vertex with the smallest ID of its component.

    Direction is ignored.  ``vertices`` defaults to every edge endpoint;
    vertices without edges label themselves.  IDs compare as strings in
    code-point order (or numerically for numeric IDs).

    Text IDs are first replaced by order-preserving longs (``compact``,
    the default for non-numeric IDs), so every round shuffles 8-byte keys
    instead of strings; the smallest long is the smallest ID, so labels are
    exact, and they are mapped back to text once at the end.
    """
    # The edges feed both the vertex list and the rounds: write them once so
    # the source (a scan of the whole log) is not read twice.
    edges = saved(edges.select("src", "dst").distinct(), "links")
    if vertices is None:
        vertices = (edges.select(F.col("src").alias("id"))
                    .unionByName(edges.select(F.col("dst").alias("id"))))
    vertices = vertices.select("id").distinct()
    if compact is None:
        compact = not isinstance(edges.schema["src"].dataType, NumericType)
    if not compact:
        forest = star_forest(edges)
        return (vertices.join(forest.select(F.col("hi").alias("id"), F.col("lo").alias("_root")),
                              "id", "left")
                .select("id", F.coalesce(F.col("_root"), F.col("id")).alias("component")))
    ids = dense_ids(vertices)
    forest = star_forest(_to_dense(edges, ids))
    roots = saved(ids.join(forest.select(F.col("hi").alias("vid"), F.col("lo").alias("_root")),
                           "vid", "left")
                  .select("id", F.coalesce(F.col("_root"), F.col("vid")).alias("_root")), "roots")
    labels = ids.select(F.col("vid").alias("_root"), F.col("id").alias("component"))
    return join_unique(roots, labels, ["_root"], ["id"], "inner").select("id", "component")


def attach_component(rows: DataFrame, components: DataFrame, key: str = "user_id") -> DataFrame:
    """Add ``component`` to every row whose ``key`` is a vertex (inner join on the ID)."""
    comp = components.select(F.col("id").alias(key), "component")
    return rows.join(comp, key, "inner")


def component_members(components: DataFrame) -> DataFrame:
    """``[component, members, size]``: sorted distinct member IDs of each component.

    This is one array per component by definition; its size is the
    component's vertex count.
    """
    return (components.groupBy("component")
            .agg(F.array_sort(F.collect_set("id")).alias("members"))
            .select("component", "members", F.size("members").cast("long").alias("size")))


def _h_index(links: DataFrame, bounds: DataFrame, total: int) -> DataFrame:
    """``[node, core]``: the largest k for which a node has k neighbours with a bound of k or more.

    Neighbours are counted per bound first, so a hub brings as many rows to its
    ordered pass as its neighbours have different bounds.
    """
    near = join_unique(links, bounds.select(F.col("node").alias("nbr"), F.col("core").alias("theirs")),
                       ["nbr"], ["node"], "inner", total=total)
    counted = near.groupBy("node", "theirs").agg(F.count(F.lit(1)).alias("n"))
    so_many = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("theirs")))
    return (counted.select("node", F.least("theirs", so_many).alias("core"))
            .groupBy("node").agg(F.max("core").alias("core")))


def core_numbers(edges: DataFrame, least: int = 1) -> DataFrame:
    """``[id, core]``: how densely each vertex is linked, for those with a core of ``least`` or more.

    A vertex's core is the largest k for which some set of vertices contains it
    and links each of its members to k others in the set.  Every vertex starts
    with its number of links as a bound, and each round lowers the bounds to
    what the neighbours' bounds allow, until none changes (Lü et al., "The
    H-index of a network node and its relation to degree and coreness", 2016).
    Vertices below ``least`` leave with their links.  Direction, repeated links
    and links to itself don't count.
    """
    edges = saved(_undirected(edges).select(F.col("hi").alias("src"), F.col("lo").alias("dst")), "links")
    ids = dense_ids(edges.select(F.col("src").alias("id")).union(edges.select("dst")))
    dense = _to_dense(edges, ids)
    links = saved(dense.select(F.col("src").alias("node"), F.col("dst").alias("nbr"))
                  .union(dense.select("dst", "src")), "both-ways")
    total, before = links.count(), None
    bounds = links.groupBy("node").agg(F.count(F.lit(1)).alias("core"))
    while True:
        seen = Observation()
        bounds = saved(bounds.where(F.col("core") >= least)
                       .observe(seen, F.count(F.lit(1)).alias("n"), F.sum("core").alias("sum")), "cores")
        now = (seen.get["n"], seen.get["sum"])
        if now == before or not now[0]:
            return ids.join(bounds.withColumnRenamed("node", "vid"), "vid").select("id", "core")
        before = now
        bounds = _h_index(links, bounds, total)
