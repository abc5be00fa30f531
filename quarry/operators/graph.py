"""Graph analytics on an edge DataFrame (``src``, ``dst``): degrees, PageRank, components.

Iterative algorithms run as repeated joins and aggregations.  Every few rounds the vertex
state is written as a table into the shared checkpoint folder and read back (the rounds in
between stay cached), which keeps the plan from growing with the number of rounds and lets
a lost executor's work be recomputed from the last table instead of from the input.  Aggregations by destination are combined map-side, so a
vertex that everybody follows costs one partial row per task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k
from quarry.session import work_dir


def degrees(edges: DataFrame) -> DataFrame:
    """In-degree and out-degree of every vertex (one pass over the edges, one shuffle)."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    return ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                  F.sum("o").cast("bigint").alias("out_degree"))


def top_followed(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k vertices with the most in-edges (ties by id ascending)."""
    followers = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    return top_k(followers, k, [F.desc("followers"), F.asc("id")])


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids appearing at either end of an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def _materialize(df: DataFrame, folder: str, **metrics) -> tuple[DataFrame, dict]:
    """Write a round's state as a Parquet table in the shared folder and read it back, which
    cuts the lineage and survives the loss of any executor.  ``metrics`` (name to aggregate
    Column) are computed from the stored table, so retried tasks never count twice."""
    df.write.mode("errorifexists").parquet(folder)
    stored = df.sparkSession.read.parquet(folder)
    return stored, _measure(stored, metrics)


def _measure(df: DataFrame, metrics: dict) -> dict:
    return df.agg(*[c.alias(k) for k, c in metrics.items()]).first().asDict() if metrics else {}


def _keep(df: DataFrame, folder: str, write: bool, previous: DataFrame | None, **metrics) -> tuple[DataFrame, dict]:
    """A round's state: written as a table every few rounds, otherwise cached by the job that
    computes its metrics."""
    if write:
        out = _materialize(df, folder, **metrics)
    else:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = (cached, _measure(cached, metrics))
    if previous is not None and previous.is_cached:
        previous.unpersist()
    return out


# Rounds between tables written to the shared folder; the rounds in between stay cached.
WRITE_EVERY = 3


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hot_vertices(edge_counts: DataFrame, id_col: str, count_col: str, partitions: int) -> tuple[list, int]:
    """(vertices whose edges alone exceed one partition's fair share, parts to split each into).

    The parts follow the largest vertex: as many as it has fair shares.  Fewer than
    ``partitions`` vertices can exceed a share, so the list is bounded by the partition count
    and is held as a literal set.
    """
    total, largest = edge_counts.agg(F.sum(count_col), F.max(count_col)).first()
    share = max(1, (total or 0) // max(1, partitions))
    hot = [r[0] for r in edge_counts.where(F.col(count_col) > share).select(id_col).collect()]
    return hot, -(-(largest or 0) // share)


def _salt(end: str, other_end: str, hot: list, parts: int) -> F.Column:
    """Salt of an edge: a hash of its far end for edges of hot vertices, else 0."""
    spread = F.pmod(F.xxhash64(F.col(other_end)), F.lit(max(1, parts))).cast("int")
    if not hot:
        return F.lit(0).alias("salt")
    return F.when(F.col(end).isin(*hot), spread).otherwise(F.lit(0)).alias("salt")


def _with_salts(df: DataFrame, id_col: str, hot: list, parts: int) -> DataFrame:
    """Give each vertex-state row the salts of its edges: all salts for a hot vertex (one
    copy each), salt 0 for every other vertex."""
    if not hot:
        return df.withColumn("salt", F.lit(0))
    salts = F.when(F.col(id_col).isin(*hot), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return df.withColumn("salt", F.explode(salts))


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """PageRank after exactly ``iterations`` rounds; rank mass of vertices without out-edges
    is spread evenly over all vertices, so ranks sum to 1.

    The weighted edges are hash-partitioned by (source, salt) once and cached, so rounds
    never shuffle the edges again: each round shuffles only the vertex ranks (a hot
    vertex's rank once per salt, to meet its spread edges) and the map-side combined contributions (to their
    destinations); every few rounds the ranks are stored as a table in the shared
    checkpoint folder.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "pagerank")
    edges = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    hot, parts = _hot_vertices(out_deg, "src", "out", _partitions(spark))
    weighted = (edges.join(out_deg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w"), _salt("src", "dst", hot, parts))
                .repartition(_partitions(spark), "src", "salt")
                .persist(StorageLevel.MEMORY_AND_DISK))
    verts = (vertices(edges).join(out_deg.withColumnRenamed("src", "id"), "id", "left")
             .select("id", F.col("out").isNull().alias("dangling")))
    dangling_sum = F.sum(F.when(F.col("dangling"), F.lit(1)).otherwise(F.lit(0)))
    verts, stats = _materialize(verts, f"{root}/vertices", n=F.count(F.lit(1)), d=dangling_sum)
    n = stats["n"]
    if n == 0:
        weighted.unpersist()
        edges.unpersist()
        return spark.createDataFrame([], "id bigint, rank double")
    ranks = verts.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = (stats["d"] or 0) / n
    base = (1.0 - damping) / n
    for i in range(iterations):
        contrib = (weighted.join(_with_salts(ranks.select(F.col("id").alias("src"), "rank"), "src", hot, parts),
                                 ["src", "salt"])
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        write = (i + 1) % WRITE_EVERY == 0 or i == iterations - 1
        ranks, stats = _keep(
            verts.join(contrib, "id", "left").select(
                "id", "dangling",
                (F.lit(base) + F.lit(damping) *
                 (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank")),
            f"{root}/ranks-{i}", write, ranks,
            d=F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))))
        dangling_mass = stats["d"] or 0.0
    weighted.unpersist()
    edges.unpersist()
    return ranks.select("id", "rank")


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links from a larger to a smaller vertex.

    The large star points every larger neighbour of a vertex at the smallest vertex it
    touches; the small star does the same for the vertex and its smaller neighbours.  Both
    keep connectivity.  Minima are combined map-side, and the joins back to the links can be
    split at run time, so a vertex adjacent to a large share of all links is no bottleneck.
    Stored links compress to a small part of their size in memory, so joins must not judge by
    file size what to broadcast.
    """
    both = links.select(F.inline(F.array(
        F.struct(F.col("hi").alias("a"), F.col("lo").alias("b")),
        F.struct(F.col("lo").alias("a"), F.col("hi").alias("b")))))
    nearest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
    large = (both.where("b > a").join(nearest.hint("merge"), "a")
             .select(F.col("b").alias("hi"), F.col("m").alias("lo")).distinct())
    smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    return (large.join(smallest.hint("merge"), "hi")
            .select(F.inline(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                                     F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))))
            .where("hi > lo").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Weakly connected components, each labelled by its smallest vertex id.

    Alternating star contractions shrink every component to a star around its smallest
    vertex; the number of rounds grows with the logarithm of the component's size, not with
    its diameter, so long chains need few rounds.  Each round's links are written as a table
    in the shared checkpoint folder, which cuts the lineage and survives lost executors.
    Edges with a null end are ignored; a vertex with only a self-loop is its own component.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "components")
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    links, _ = _materialize(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("hi"),
                                         F.least("src", "dst").alias("lo")).distinct(),
        f"{root}/links")
    state, step = None, 0
    while True:
        # The same links twice in a row: every component is a star.
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links, _ = _materialize(_star_round(links), f"{root}/links-{step}")
        step += 1
    return vertices(edges).join(links.withColumnRenamed("hi", "id").hint("merge"), "id", "left").select(
        "id", F.coalesce("lo", "id").alias("component"))


def suggest_follows(edges: DataFrame, k: int = 10) -> DataFrame:
    """(id, rank, suggested, shared): the k accounts most followed by those whom ``id`` follows.

    ``edges`` are distinct and without self-loops.  Ties go to the smaller id.  Paths are
    counted before the shuffle, and each task keeps k candidates per user.
    """
    first = edges.select(F.col("src").alias("id"), F.col("dst").alias("via"))
    second = edges.select(F.col("src").alias("via"), F.col("dst").alias("suggested"))
    shared = (first.join(second, "via").where("id <> suggested")
              .groupBy("id", "suggested").agg(F.count(F.lit(1)).alias("shared")))
    followed = edges.select(F.col("src").alias("id"), F.col("dst").alias("suggested"))
    order = Window.partitionBy("id").orderBy(F.desc("shared"), F.asc("suggested"))
    return (shared.join(followed, ["id", "suggested"], "left_anti").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("id", "rank", "suggested", "shared"))


def triangles(edges: DataFrame) -> DataFrame:
    """(id, neighbours, triangles, clustering) of every vertex, directions ignored.

    Every link points from the vertex with fewer neighbours to the one with more, and pairs
    are only formed among the links leaving a vertex.  A vertex linked to everybody thus
    forms few pairs, and the total stays below the number of links times its square root.
    """
    root = work_dir(edges.sparkSession, "triangles")
    links, _ = _materialize(edges.where("src <> dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), f"{root}/links")
    counts, _ = _materialize(links.select(F.explode(F.array("a", "b")).alias("id"))
                             .groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")), f"{root}/neighbours")
    ends = [counts.select(F.col("id").alias(c), F.struct("neighbours", "id").alias(f"{c}_size")) for c in "ab"]
    upward, _ = _materialize(links.join(ends[0], "a").join(ends[1], "b").select(
        F.least("a_size", "b_size").alias("low"), F.greatest("a_size", "b_size").alias("high")), f"{root}/upward")
    pairs = (upward.select("low", F.col("high").alias("x")).join(upward.select("low", F.col("high").alias("y")), "low")
             .where("x < y"))
    closed = pairs.join(upward.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    found = (closed.select(F.explode(F.array("low.id", "x.id", "y.id")).alias("id"))
             .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counts.join(found, "id", "left").select(
        "id", "neighbours", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
        F.when(F.col("neighbours") > 1, F.coalesce("triangles", F.lit(0)) / possible).alias("clustering"))


def _spread(links: DataFrame, key: str, other: str):
    """Links cached by one end, a hot vertex's links over several tasks, and a function that gives
    vertex state the salts under which it meets them."""
    hot, parts = _hot_vertices(links.groupBy(key).agg(F.count(F.lit(1)).alias("n")), key, "n", _partitions(links.sparkSession))
    kept = (links.withColumn("salt", _salt(key, other, hot, parts))
            .repartition(_partitions(links.sparkSession), key, "salt").persist(StorageLevel.MEMORY_AND_DISK))
    return kept, lambda state: _with_salts(state, key, hot, parts)


def _undirected(edges: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Every link between two different vertices once (a < b), stored, and their number."""
    pairs, stats = _materialize(edges.where("src <> dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), folder, n=F.count(F.lit(1)))
    return pairs, stats["n"]


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


# Graphs of at most this many vertices are counted exactly, by 20 words of 64 marks.
EXACT_VERTICES = 1280


def _marked(vertices: DataFrame, count: int) -> tuple[DataFrame, list[float]]:
    """The mark (``place``) that each vertex leaves in each kind of sketch (``kind``), and how many
    vertices a sketch with 0, 1, 2... marks stands for.

    Few vertices have a mark each.  Otherwise there are four kinds, and in each a hash gives every
    vertex one of 64 buckets and a level, each level half as likely as the one before, so that
    sets of any size fill some levels in part.
    """
    if count <= EXACT_VERTICES:
        return (vertices.select("*", F.lit(0).alias("kind"), (F.row_number().over(Window.orderBy("id")) - 1).alias("place")),
                [float(n) for n in range(count + 1)])
    levels = 3 + math.ceil(math.log2(count / 64))
    hashed = vertices.withColumn("kind", F.explode(F.array(*map(F.lit, range(4))))).withColumn("hash", F.xxhash64("id", "kind"))
    rest = F.shiftrightunsigned("hash", 6)
    level = F.least(F.bit_count(rest.bitwiseAND(-rest) - 1), F.lit(levels - 1))
    chance = 0.5 ** np.minimum(np.arange(1, levels + 1), levels - 1) / 64
    sizes = np.append(0.0, np.geomspace(0.1, 64 * 2.0 ** (levels + 1), 20_000))
    marks = 64 * (1 - np.exp(np.outer(sizes, np.log1p(-chance)))).sum(axis=1)
    return (hashed.withColumn("place", level * 64 + F.pmod("hash", F.lit(64))).drop("hash"),
            np.interp(np.arange(64 * levels + 1), marks, sizes).tolist())


def separation(edges: DataFrame) -> DataFrame:
    """(distance, pairs): how many pairs of vertices are at most that many links apart, directions ignored.

    Every vertex keeps small sketches of the vertices within reach, and each round merges those of
    its neighbours that reached new ones; their estimates add up to the pairs.  A sketch is about
    20 words of marks, merged by a bitwise or.  All vertices of a component end with the same
    sketches, so their error is known from the component's true size; an estimate is put right by
    it the more, the more of the component it covers.  Links (distance 1) are counted exactly, and
    so is everything in graphs of up to 1,280 vertices; else the standard error is about 2.5%.
    Rounds end when no sketch changes, so their number is at most the longest distance.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "separation")
    pairs, count = _undirected(edges, f"{root}/pairs")
    if not count:
        return spark.createDataFrame([], "distance int, pairs bigint")
    members, stats = _materialize(connected_components(pairs.toDF("src", "dst")), f"{root}/members", n=F.count(F.lit(1)))
    marked, estimates = _marked(members, stats["n"])
    words = [f"w{i}" for i in range(-(-(len(estimates) - 1) // 64))]
    merge = [F.bit_or(w).alias(w) for w in words]
    marks = sum((F.bit_count(w) for w in words[1:]), F.bit_count(words[0])).alias("marks")
    estimate = F.get(F.split(F.lit(" ".join(map(str, estimates))), " ").cast("array<double>"), F.col("marks"))
    own = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    start, _ = _materialize(marked.select("id", "kind", "component", *[
        F.when(F.floor(F.col("place") / 64) == i, own).otherwise(F.lit(0).cast("bigint")).alias(w)
        for i, w in enumerate(words)]), f"{root}/start")
    whole = (start.groupBy("component", "kind").agg(F.count(F.lit(1)).alias("size"), *merge)
             .select("component", "kind", "size", marks).withColumn("guess", estimate).drop("marks"))
    state, kinds = _materialize(start.join(whole, ["component", "kind"]).select(
        "id", "kind", "size", "guess", F.lit(0).alias("before"), F.lit(1).alias("marks"), *words), f"{root}/reach-0",
        n=F.max("kind") + 1)
    links, meeting = _spread(_both_ways(pairs), "a", "b")
    reached = estimate * F.pow(F.col("size") / F.col("guess"), estimate / F.col("guess"))
    found: list[int] = []
    while True:
        step = len(found) + 1
        news = state.where("marks > before").select(F.col("id").alias("a"), "kind", *words)
        told = links.join(meeting(news), ["a", "salt"]).select(
            F.col("b").alias("id"), "kind", F.lit(0).cast("bigint").alias("size"), F.lit(0.0).alias("guess"),
            F.lit(0).alias("marks"), *words)
        merged = (told.unionByName(state.drop("before")).groupBy("id", "kind")
                  .agg(F.max("size").alias("size"), F.max("guess").alias("guess"), F.max("marks").alias("before"), *merge)
                  .select("*", marks))
        state, stats = _keep(merged, f"{root}/reach-{step}", step % WRITE_EVERY == 0, state,
                             pairs=F.sum(reached - 1) / 2, grown=F.count_if(F.col("marks") > F.col("before")))
        if not stats["grown"]:
            break
        found.append(max(found[-1], round(stats["pairs"] / kinds["n"])) if found else count)
    if state.is_cached:
        state.unpersist()
    links.unpersist()
    return spark.createDataFrame(list(enumerate(found, 1)), "distance int, pairs bigint")


def _group_vertices(links: DataFrame, folder: str, min_gain: float) -> tuple[DataFrame, float]:
    """Groups of vertices (node, community) found by moving each to the best group next to it,
    and their modularity.

    ``links`` (a, b, w) hold both directions; a link from a vertex to itself is weight inside it.
    All vertices choose at once, but one half moves in a round and the other half in the next,
    and a group of one is only joined by vertices of groups with a larger id, so that
    neighbours don't keep swapping places.  Rounds end when three in a row gain next to nothing.
    """
    total = links.agg(F.sum("w")).first()[0]
    links, meeting = _spread(links, "b", "a")
    state, _ = _materialize(links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("k"))
                            .select("node", F.col("node").alias("community"), "k"), f"{folder}/start")
    best, stalled, step = -1.0, 0, 0
    loop, stays = F.col("a") == F.col("b"), F.col("community") == F.col("own")
    gain = F.col("w") - F.col("k") * (F.col("size") - F.when(stays, F.col("k")).otherwise(0.0)) / total
    while stalled < 3:
        step += 1
        told = links.join(meeting(state.select(F.col("node").alias("b"), "community")), ["b", "salt"]).select(
            F.col("a").alias("node"), "community", F.when(loop, 0.0).otherwise(F.col("w")).alias("w"),
            F.when(loop, F.col("w")).otherwise(0.0).alias("inner"))
        here = state.select("node", "community", F.lit(0.0).alias("w"), F.lit(0.0).alias("inner"))
        near = told.unionByName(here).groupBy("node", "community").agg(F.sum("w").alias("w"), F.sum("inner").alias("inner"))
        sizes = state.groupBy("community").agg(F.sum("k").alias("size"), F.count(F.lit(1)).alias("members"))
        chosen = (near.join(sizes, "community").join(state.select("node", F.col("community").alias("own"), "k"), "node")
                  .where(stays | (F.col("members") > 1) | (F.col("community") < F.col("own")))
                  .groupBy("node", "own", "k").agg(
                      F.max(F.struct(gain.alias("gain"), stays.alias("stays"), (-F.col("community")).alias("c"))).alias("best"),
                      F.sum(F.when(stays, F.col("w") + F.col("inner"))).alias("inside"),
                      F.max(F.when(stays, F.col("size"))).alias("size")))
        moves = F.pmod(F.xxhash64("node", F.lit(step // 2)), F.lit(2)) == step % 2
        state, stats = _keep(
            chosen.select("node", F.when(moves, -F.col("best.c")).otherwise(F.col("own")).alias("community"), "k", "own",
                          "inside", "size"), f"{folder}/round-{step}", step % WRITE_EVERY == 0, state,
            inside=F.sum("inside"), expected=F.sum(F.col("k") * F.col("size")))
        quality = stats["inside"] / total - stats["expected"] / total ** 2  # of the groups before this round's moves
        stalled = 0 if quality > best + min_gain else stalled + 1
        best = max(best, quality)
    found, _ = _materialize(state.select("node", F.col("own").alias("community")), f"{folder}/found")
    if state.is_cached:
        state.unpersist()
    links.unpersist()
    return found, quality


def communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """(id, community): vertices split into communities with many links inside, directions ignored.

    Vertices are grouped for modularity, each group becomes one vertex of a smaller graph, and
    that is grouped again until nothing is won (the Louvain method).  Last, a community that
    isn't connected is split into its parts.  A community is named after its smallest id;
    vertices without a link to another one are left out.
    """
    spark = edges.sparkSession
    root = work_dir(spark, "communities")
    pairs, count = _undirected(edges, f"{root}/pairs")
    if not count:
        return spark.createDataFrame([], "id bigint, community bigint")
    links = _both_ways(pairs).withColumn("w", F.lit(1.0))
    members = vertices(pairs.toDF("src", "dst")).select("id", F.col("id").alias("node"))
    last, level = -1.0, 0
    while True:
        found, quality = _group_vertices(links, f"{root}/level-{level}", min_gain)
        if quality <= last + min_gain:
            break
        members, _ = _materialize(members.join(found, "node").select("id", F.col("community").alias("node")),
                                  f"{root}/members-{level}")
        ends = [found.select(F.col("node").alias(end), F.col("community").alias(f"{end}_group")) for end in "ab"]
        links, _ = _materialize(links.join(ends[0], "a").join(ends[1], "b")
                                .groupBy(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
                                .agg(F.sum("w").alias("w")), f"{root}/links-{level}")
        last, level = quality, level + 1
    ends = [members.select(F.col("id").alias(end), F.col("node").alias(f"{end}_group")) for end in "ab"]
    inside = (pairs.join(ends[0], "a").join(ends[1], "b").where("a_group = b_group")
              .select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return members.select("id").join(connected_components(inside), "id", "left").select(
        "id", F.coalesce("component", "id").alias("community"))
