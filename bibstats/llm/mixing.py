"""Mix the documents of several sources to target shares of the words.

Every source's documents are shuffled and put end to end, and this stream is cut into blocks
of equally many words. A schedule says which source fills each slot of the mix: slots are
the points of a van der Corput sequence, and a point belongs to the source in whose part of the
cumulative target weights it falls. Any stretch of the mix therefore holds the sources
in nearly their target shares. A source's n-th slot takes its n-th block; a source that is
wanted more than once starts again at its first block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibstats.llm.tables import staged, with_running_totals

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 8192


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source, source_no, source_size, weight and target of every source of ``sizes`` (source, size).

    Sources in code point order, null last, take ``weights`` in turn. They share the sum of all
    sizes by weight, but none is to give more than ``max_repeats`` times its own size; what is
    over goes to the others by weight until no target is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_running_totals(sources, [F.col("source").asc_nulls_last()], "mix-sources", before=F.lit(1))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("before") % len(weights) + 1).cast("int"))
    sources = staged(sources.select("source", F.col("before").alias("source_no"), "source_size", weight.alias("weight")), "mix-weights")
    limit = F.col("source_size") * max_repeats
    level, n_full = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.count_if(full).alias("n_full"),
            F.sum(F.when(full, limit).otherwise(0)).alias("given"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("open_weight"),
        ).first()
        if row["n_full"] == n_full or not row["open_weight"]:
            break
        n_full = row["n_full"]
        level = (row["total"] - row["given"]) / row["open_weight"]
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))


def slot_schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """source_no, slot, block and n_wanted: which block of which source fills each slot of the mix.

    ``slot`` gives the order in the mix; its numbers have gaps. The last slot of a source wants only the
    words that are missing from its target, so every source gives its target in whole words.
    """
    wanted = F.floor("target")
    a_round = F.ceil(F.col("source_size") / block_words)
    slots = F.floor(wanted / F.col("source_size")) * a_round + F.ceil((wanted % F.col("source_size")) / block_words)
    plan = (
        sources.where("source_size > 0")
        .select("source_no", "source_size", wanted.alias("wanted"), a_round.alias("a_round"), slots.alias("n_slots"))
        .where("n_slots > 0")
    )
    plan = staged(with_running_totals(plan, [F.col("source_no")], "mix-plan", before=F.col("n_slots")), "mix-slots")
    n_slots = plan.agg(F.coalesce(F.sum("n_slots"), F.lit(0))).first()[0]
    bits = max(1, (n_slots - 1).bit_length())
    # A source's cells are listed in two steps, so that one row never holds all cells of a large source.
    step = 1 << 12
    last = F.col("before") + F.col("n_slots") - 1
    cells = (
        plan.withColumn("part", F.explode(F.sequence(F.floor(F.col("before") / step), F.floor(last / step))))
        .repartition("source_no", "part")
        .withColumn("cell", F.explode(F.sequence(F.greatest("before", F.col("part") * step), F.least(last, F.col("part") * step + step - 1))))
    )
    # Cell c of the unit interval is the point whose number has the bits of c in reverse.
    slot = F.conv(F.reverse(F.lpad(F.bin("cell"), bits, "0")), 2, 10).cast("bigint")
    cells = cells.select("source_no", "source_size", "wanted", "a_round", F.col("before").alias("first_cell"), slot.alias("slot"))
    ranked = with_running_totals(cells, [F.col("source_no"), F.col("slot")], "mix-ranks", before=F.lit(1))
    rank = F.col("before") - F.col("first_cell")
    block = rank % F.col("a_round")
    earlier = F.floor(rank / F.col("a_round")) * F.col("source_size") + block * block_words
    return ranked.select("source_no", "slot", block.alias("block"), F.least(F.lit(block_words), F.col("wanted") - earlier).alias("n_wanted"))


def place_documents(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """``sizes`` (doc_id, source, size) with its source's columns and ``start``, its place in the source's shuffled stream.

    The shuffle depends on ids alone, so it is the same in every run.
    """
    order = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id"), F.col("doc_id"), F.col("size")]
    placed = with_running_totals(sizes, order, "mix-documents", before=F.col("size"))
    firsts = with_running_totals(sources, [F.col("source_no")], "mix-starts", before=F.col("source_size"))
    firsts = firsts.select(F.col("source").alias("of"), "source_no", "source_size", "target", F.col("before").alias("first"))
    return (
        placed.join(firsts, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("start", F.col("before") - F.col("first"))
        .drop("of", "before", "first")
    )


def fill_slots(placed: DataFrame, schedule: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: slot, offset, doc_id, first_word, n_words, and source_no and start of the document.

    Reading rows by slot and offset gives the training order: ``n_words`` words of the document from its
    word ``first_word`` (from 0). A document that crosses a block border gives a row to each block.
    """
    end = F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest("start", F.col("block") * block_words)
    pieces = pieces.select(
        "doc_id",
        "source_no",
        "start",
        "block",
        (begin - F.col("start")).alias("first_word"),
        (begin - F.col("block") * block_words).alias("offset"),
        (F.least(end, (F.col("block") + 1) * block_words) - begin).alias("n"),
    )
    return (
        pieces.join(schedule, ["source_no", "block"])
        .withColumn("n_words", F.least("n", F.col("n_wanted") - F.col("offset")))
        .where("n_words > 0")
        .select("slot", "offset", "doc_id", "first_word", "n_words", "source_no", "start")
    )


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, size, source_size, target of its source, taken (words the mix takes) and source.

    Null and empty texts have size 0 and give nothing. Documents without a source form a source of their
    own. Repeated rows count as documents of their own; other columns are ignored. No document gives more than
    three times its words.
    """
    sizes = staged(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mix-sizes")
    sources = staged(source_targets(sizes, weights), "mix-targets")
    placed = staged(place_documents(sizes, sources), "mix-places")
    mix = fill_slots(placed, slot_schedule(sources, block_words), block_words)
    taken = mix.groupBy("source_no", F.col("start").alias("key")).agg(F.sum("n_words").alias("taken"))
    return (
        placed.withColumn("key", F.when(F.col("size") > 0, F.col("start")))
        .join(taken, ["source_no", "key"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")
    )
