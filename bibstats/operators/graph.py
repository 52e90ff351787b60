"""The co-author network: connected components, hop distance and random-walk rank.

Two names are linked when they share a kept publication row. The network is
never materialised as name pairs: a row with N names would give N(N-1)/2 of
them. Every algorithm runs on the bipartite graph of *name sets* (the distinct
normalised names of a row, repeated rows folded into a count) and their
member names, which has one edge per contributor position:

* components: min-label propagation through the sets, plus pointer jumping
  (a name takes its label's label), so rounds grow with log of the diameter
  rather than with the diameter;
* distance: breadth-first search, one round per hop (names to sets to names);
* rank: an iteration where a set sums r(b)/W(b) over its members once and
  every member takes that sum minus its own share, which equals the weighted
  sum over its co-authors without listing them.

Each round's result is checkpointed into the session's checkpoint folder, so
the plan stays one round deep and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibstats.functions import normalize_name
from bibstats.operators.authors import authorship_scores
from bibstats.operators.contributors import with_contributors
from bibstats.session import checkpoint_root, remove_folder, run_folder, shuffles_removed

DAMPING = 0.85


def name_sets(pubs: DataFrame) -> DataFrame:
    """set_id, names (sorted distinct normalised names), n_rows (kept rows with that set).

    Written to a fresh folder under the checkpoint root, so ``set_id`` is
    fixed for the whole computation.
    """
    spark = pubs.sparkSession
    names = F.array_sort(F.array_distinct(F.transform("contributors", lambda x: normalize_name(x))))
    sets = (
        pubs.select(names.alias("names"))
        .groupBy("names")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    path = run_folder(spark, "name-sets")
    sets.write.parquet(path)
    return spark.read.parquet(path)


def memberships(sets: DataFrame) -> DataFrame:
    """set_id, author, n_rows and size (names in the set): one row per set member."""
    return sets.select(
        "set_id", "n_rows", F.size("names").alias("size"), F.explode("names").alias("author")
    )


def _stage(df: DataFrame) -> DataFrame:
    """Cut the lineage: a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# --------------------------------------------------------------------------- components


def connected_components(pubs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """author, component (smallest name of its component) and component_size."""
    members = _stage(memberships(name_sets(pubs)).select("set_id", "author"))
    labels = _stage(members.select("author").distinct().withColumn("label", F.col("author")))
    for _ in range(max_rounds):
        set_label = members.join(labels, "author").groupBy("set_id").agg(F.min("label").alias("set_label"))
        pulled = (
            members.join(set_label, "set_id")
            .groupBy("author")
            .agg(F.min("set_label").alias("pulled"))
        )
        step = labels.join(pulled, "author", "left").select(
            "author", "label", F.least("label", F.coalesce("pulled", "label")).alias("new")
        )
        # Pointer jumping: a name also takes the label of its label.
        parent = step.select(F.col("author").alias("new"), F.col("new").alias("grand"))
        jumped = step.join(parent, "new", "left").select(
            "author", "label", F.least("new", F.coalesce("grand", "new")).alias("new")
        )
        jumped = _stage(jumped)
        changed = jumped.where(F.col("new") != F.col("label")).count()
        labels = jumped.select("author", F.col("new").alias("label"))
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "author", F.col("label").alias("component"), "component_size"
    )


def person_scores(records: DataFrame) -> DataFrame:
    """person, n_names and score: authorship credit per person instead of per name.

    A home page (a record of type ``www``) lists the names of one person, and names linked
    through several pages are one person too. ``person`` is the smallest of the names,
    ``n_names`` counts them all, also those without credit. Any other name stands alone.
    """
    names = F.filter(F.transform("authors", lambda x: normalize_name(x)), lambda x: x != "")
    pages = records.where("pub_type = 'www'").select(names.alias("contributors")).where(F.size("contributors") > 1)
    people = connected_components(pages)
    scores = authorship_scores(with_contributors(records), normalize=True)
    return (
        scores.join(people, "author", "left")
        .groupBy(F.coalesce("component", "author").alias("person"))
        .agg(F.max(F.coalesce("component_size", F.lit(1))).cast("long").alias("n_names"), F.sum("score").alias("score"))
    )


# --------------------------------------------------------------------------- distance


def most_prolific_name(pubs: DataFrame) -> DataFrame:
    """One row: the normalised name with the most contributor positions, ties to the smallest."""
    pos = pubs.select(F.explode("contributors").alias("a")).select(normalize_name("a").alias("author"))
    counts = pos.groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("author")).limit(1).select("author")


def collaboration_distance(pubs: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """author and distance: fewest co-author hops from the most prolific name, reachable names only."""
    members = _stage(memberships(name_sets(pubs)).select("set_id", "author"))
    frontier = _stage(most_prolific_name(pubs).withColumn("distance", F.lit(0)))
    visited = frontier
    for hop in range(1, max_rounds + 1):
        sets = members.join(frontier.select("author"), "author").select("set_id").distinct()
        reached = members.join(sets, "set_id").select("author").distinct()
        new = reached.join(visited.select("author"), "author", "left_anti").withColumn(
            "distance", F.lit(hop)
        )
        frontier = _stage(new)
        if frontier.isEmpty():
            break
        visited = _stage(visited.unionByName(frontier))
    else:
        raise RuntimeError(f"names were still being reached after {max_rounds} hops")
    return visited.select("author", F.col("distance").cast("int").alias("distance"))


# --------------------------------------------------------------------------- rank


def coauthor_rank(pubs: DataFrame, tol: float = 1e-11, max_rounds: int = 1000) -> DataFrame:
    """author and rank, the stationary score of the weighted co-author random walk.

    With V names and W(b) the summed edge weight of b, rank solves
    r(a) = (1 - d)/V + d (sum_b r(b) w(b, a)/W(b) + sum over isolated b of r(b)/V).
    Iterates until one more step of the walk changes the ranks by less than ``tol`` in all.

    Isolated names all have the same rank, the constant part of the equation, so only the
    others are iterated. The walk goes both ways along every edge, so its eigenvalues are real
    and Chebyshev's weights apply: each round moves on from the last two, which takes about a
    third of the rounds of a plain power iteration.

    Names are numbered once, and rounds move numbers only: the members' shares go to the name
    sets and back. Each round writes its ranks to a folder, so that plans stay one round deep.
    That of the last round and the round's shuffle files are then removed, so the disk holds
    one round however many there are.
    """
    spark = pubs.sparkSession
    sets = memberships(name_sets(pubs))
    # W(a) = sum over sets holding a of n_rows * (size - 1); isolated names have W = 0.
    weight = sets.groupBy("author").agg(F.sum(F.col("n_rows") * (F.col("size") - 1)).cast("double").alias("w"))
    names = _stage(weight.withColumn("id", F.monotonically_increasing_id()))
    n_nodes, n_linked = names.agg(F.count(F.lit(1)), F.count_if(F.col("w") > 0)).first()
    if n_nodes == 0:
        return names.select("author", F.col("w").alias("rank"))
    const = (1.0 - DAMPING) / (n_nodes - DAMPING * (n_nodes - n_linked))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = sets.where("size > 1").join(names.hint("merge"), "author").select("set_id", "n_rows", "id")
    members = members.repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    start = F.lit(1.0 / n_nodes)
    rank = names.where("w > 0").select("id", "w", start.alias("old"), start.alias("r"))
    folder, pull = run_folder(spark, "ranks"), 1.0
    with shuffles_removed(spark):
        for i in range(max_rounds):
            shares = members.join(rank.select("id", (F.col("r") / F.col("w")).alias("share")), "id")
            others = F.sum("share").over(Window.partitionBy("set_id")) - F.col("share")
            walked = shares.select("id", (F.col("n_rows") * others).alias("part")).groupBy("id").agg(F.sum("part").alias("part"))
            step = F.lit(const) + F.lit(DAMPING) * F.col("part")
            new = rank.join(walked, "id").select(
                "id",
                "w",
                F.col("r").alias("old"),
                (F.col("old") + F.lit(pull) * (step - F.col("old"))).alias("r"),
                F.abs(step - F.col("r")).alias("change"),
            )
            new.write.parquet(f"{folder}/{i}")
            rank = spark.read.schema(new.schema).parquet(f"{folder}/{i}")
            if i > 0:
                remove_folder(spark, f"{folder}/{i - 1}")
            if (rank.agg(F.sum("change")).first()[0] or 0.0) < tol:
                break
            pull = 1.0 / (1.0 - DAMPING**2 * pull / (2.0 if i == 0 else 4.0))
        else:
            raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
    members.unpersist()
    return names.join(rank.select("id", "r").hint("merge"), "id", "left").select("author", F.coalesce("r", F.lit(const)).alias("rank"))
