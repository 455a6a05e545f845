"""How tightly accounts hang together: core and truss numbers and strongly connected components.

All repeat a step until nothing changes.  Each step is stored, so a lost executor costs
part of one step at most.  They take edges ``(src, dst)``; repeated edges count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.operators.graph import vertices
from arcflow.operators.pagerank import along_links, by_id, link_table, prepare_links
from arcflow.operators.triangles import triangle_corners
from arcflow.session import stored


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(id, core)``: the largest ``k`` for which a set of vertices holds ``id`` and each
    vertex of the set has ``k`` neighbours in it.

    Direction and self-loops make no difference.  Everyone starts with the largest ``k``
    such that ``k`` neighbours have ``k`` neighbours or more, and goes down while fewer than
    ``k`` neighbours have reached ``k``.  Each vertex remembers how many neighbours have
    reached each number up to its own, so only those that went down tell their neighbours.
    What they tell is added up per neighbour and number first, so a vertex with very many
    neighbours is spread over all tasks.
    """
    links = edges.where("src <> dst").select("src", "dst")
    links, near = link_table(stored(links.unionAll(links.select("dst", "src")).distinct().withColumn("n", F.lit(1)), "neighbours"))
    links = prepare_links(links.select("src", "_salt", "dst"))
    above = Window.partitionBy("id").orderBy(F.desc("out"))
    cores = (along_links(links, near, "out").groupBy("id", "out").agg(F.count("*").alias("n"))
             .withColumn("reach", F.least("out", F.sum("n").over(above))).groupBy("id").agg(F.max("reach").cast("int").alias("core")))
    known = stored(cores.join(near, "id").select("id", "_s", "core", F.expr("array_repeat(0L, core)").alias("reached")), "cores")
    size, known = known.count(), by_id(known)
    # Who tells its neighbours that it has, or no longer has, reached the numbers above low up to high.
    told = known.select("id", "_s", F.lit(0).alias("low"), F.col("core").alias("high"), F.lit(1).alias("change"))
    later = known.limit(0)
    while not told.isEmpty():
        news = (along_links(links, told, "low", "high", "change").groupBy("id", "low", "high").agg(F.sum("change").alias("change"))
                .groupBy("id").agg(F.collect_list(F.struct("low", "high", "change")).alias("news")))
        newest = F.coalesce("later.reached", "known.reached")
        reached = F.expr("transform(reached, (n, i) -> n + aggregate(news, 0L, (s, x) -> s + if(x.low <= i and i < x.high, x.change, 0L)))")
        heard = (known.alias("known").join(news, "id").join(later.alias("later"), "id", "left")
                 .select("id", "known._s", newest.alias("reached"), "news").select("id", "_s", F.size("reached").alias("was"), reached.alias("reached"))
                 .withColumn("core", F.expr("size(filter(reached, (n, i) -> n > i))")))
        heard = stored(heard.withColumn("reached", F.expr("slice(reached, 1, core)")), "cores")
        told = heard.where("core < was").select("id", "_s", F.col("core").alias("low"), F.col("was").alias("high"), F.lit(-1).alias("change"))
        heard = heard.select(known.columns)
        later = stored(heard.unionAll(later.join(heard, "id", "left_anti").select(known.columns)), "cores")
        if later.count() > size / 8:
            merged = by_id(stored(later.unionAll(known.join(later, "id", "left_anti").select(known.columns)), "cores"))
            known.unpersist()
            known, later = merged, later.limit(0)
    cores = stored(later.unionAll(known.join(later, "id", "left_anti").select(known.columns)).select("id", "core"), "cores")
    links.unpersist()
    known.unpersist()
    return vertices(edges).join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0)).alias("core"))


def truss_numbers(edges: DataFrame) -> DataFrame:
    """``(a, b, truss)`` for each pair ``a < b`` of linked vertices: the largest ``k`` for which a
    set of pairs holds this one and each pair of the set lies in ``k - 2`` triangles of the set.

    Direction and self-loops make no difference.  Triangles are listed once.  Each pair
    starts with the number of its triangles and then takes the largest ``k`` such that ``k`` of them have
    no pair below ``k``, until no pair changes.  A pair with very many triangles is spread
    over all tasks, as its triangles are counted per number first.
    """
    pairs = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    corners = F.array_sort(F.array("u", "v", "w"))
    triangles = stored(triangle_corners(edges).select(*(corners[i].alias(c) for i, c in enumerate("xyz"))), "triangles")
    sides = [("x", "y"), ("x", "z"), ("y", "z")]
    each = F.explode(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in sides))).alias("side")
    held = stored(triangles.select(each).groupBy("side.a", "side.b").agg(F.count("*").alias("held")), "support")
    above = Window.partitionBy("a", "b").orderBy(F.desc("level"))
    while not held.isEmpty():
        levels = triangles
        for a, b in sides:
            levels = levels.join(held.select(F.col("a").alias(a), F.col("b").alias(b), F.col("held").alias(a + b)), [a, b])
        levels = (levels.select(each, F.least("xy", "xz", "yz").alias("level"))
                  .groupBy("side.a", "side.b", "level").agg(F.count("*").alias("n")))
        following = (levels.withColumn("reach", F.least("level", F.sum("n").over(above)))
                     .groupBy("a", "b").agg(F.max("reach").alias("next")))
        following = stored(following.join(held, ["a", "b"]), "support")
        held = following.select("a", "b", F.col("next").alias("held"))
        if following.where("next <> held").isEmpty():
            break
    return pairs.join(held, ["a", "b"], "left").select("a", "b", (F.coalesce("held", F.lit(0)) + 2).cast("int").alias("truss"))


def _spread(links: DataFrame, values: DataFrame) -> DataFrame:
    """``(id, value)``: the lowest value that reaches each vertex along the links, null if none does.

    The links are dealt once and stay in place; only values that are new to a vertex travel.
    """
    links, out = link_table(links.withColumn("n", F.lit(1)))
    links = prepare_links(links.select("src", "_salt", "dst"))
    values = values.join(out.select("id", "_s"), "id", "left")
    values = stored(values.withColumn("fresh", F.col("value").isNotNull()), "reached")
    while not values.where("fresh").isEmpty():
        sent = (along_links(links, values.where("fresh and _s is not null"), "value")
                .groupBy("id").agg(F.min("value").alias("sent")))
        lower = F.expr("sent is not null and (value is null or sent < value)")
        values = stored(values.join(sent, "id", "left").select(
            "id", "_s", F.least("value", "sent").alias("value"), lower.alias("fresh")), "reached")
    links.unpersist()
    return values.select("id", "value")


def _loose_ends(links: DataFrame) -> DataFrame:
    """``id`` of the vertices that have links in one direction only."""
    ends = F.array(F.struct(F.col("src").alias("id"), F.lit(True).alias("leads"), F.lit(False).alias("led")),
                   F.struct(F.col("dst").alias("id"), F.lit(False).alias("leads"), F.lit(True).alias("led")))
    found = links.select(F.inline(ends)).groupBy("id").agg(F.bool_or("leads").alias("leads"), F.bool_or("led").alias("led"))
    return stored(found.where("not (leads and led)").select("id"), "loose-ends")


def strong_components(edges: DataFrame) -> DataFrame:
    """``(id, component, members)``: who can reach each other along the edges.

    ``component`` is the lowest id of the group and ``members`` its size; vertices that
    share a group with nobody are groups of their own.  Each vertex learns the lowest
    id that reaches it.  Where such an id is reached in turn by a vertex that it
    reaches, both belong together.  Vertices without a link in or out are set aside,
    the rest goes through another pass.
    """
    links = stored(edges.where("src <> dst").select("src", "dst").distinct(), "links")
    found = None
    while True:
        # Links that cannot be on a circle, as nothing leads to them or on from them.
        while not (loose := _loose_ends(links)).isEmpty():
            links = stored(links.join(loose.withColumnRenamed("id", "src"), "src", "left_anti")
                           .join(loose.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"), "links")
        if links.isEmpty():
            break
        colours = stored(_spread(links, vertices(links).withColumn("value", F.col("id"))), "colours")
        ends = [colours.select(F.col("id").alias(end), F.col("value").alias(f"{end}_colour")) for end in ("src", "dst")]
        same = stored(links.join(ends[0], "src").join(ends[1], "dst").where("src_colour = dst_colour").select("src", "dst"), "links")
        back = _spread(same.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                       colours.select("id", F.when(F.col("id") == F.col("value"), F.col("id")).alias("value")))
        group = stored(back.where("value is not null").select("id", F.col("value").alias("component")), "components")
        found = group if found is None else found.unionAll(group)
        done = group.select(F.col("id").alias("src"))
        links = stored(same.join(done, "src", "left_anti").join(done.withColumnRenamed("src", "dst"), "dst", "left_anti")
                       .select("src", "dst"), "links")
    everyone = vertices(edges)
    if found is None:
        return everyone.select("id", F.col("id").alias("component"), F.lit(1).cast("long").alias("members"))
    groups = everyone.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    return groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component").select("id", "component", "members")
