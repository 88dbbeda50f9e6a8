"""Mix documents of several sources so that each source reaches its target share.

Documents are dealt to blocks at random within their source. A source whose
target is k times its size and a bit more gives all blocks k times and some of
them once more; the last document is cut to meet the target to the word. So
each source has an exact quota of blocks. A tree then splits the quotas among
the output shards: each node halves its blocks by a multivariate
hypergeometric draw, which is how a fair shuffle would split them, without
moving any document. Every block goes whole to its shard, where ``place``
orders the documents at random.

All of it is DataFrame expressions. The only rows that are gathered are one per
source and its blocks, of which a source has at most ``MOST_BLOCKS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MOST_BLOCKS = 1 << 14
_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def uniform(*parts: Column) -> Column:
    """A repeatable number from 0 to below 1 for the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def share_targets(sources: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of (source, size, weight).

    Targets share the sum of all sizes by weight. None exceeds ``most_repeats``
    times its source's size; what is cut off there is shared out again among
    the others, until none is above its limit. One row is read back per turn.
    """
    limit = F.col("size") * F.lit(most_repeats)
    level = 0.0
    while True:
        # per unit of weight: all words that sources at their limit don't take
        full = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(
            F.sum("size").alias("all"), F.sum(F.when(full, limit)).alias("fixed"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if not row["all"] or not row["open"]:
            break
        risen = (row["all"] - (row["fixed"] or 0.0)) / row["open"]
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)).cast("double"))


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked`` ones.

    Inverts the distribution at ``chance``, a uniform number: from the likeliest
    count, the odds of the next count up or down are a simple ratio. Twelve
    standard deviations each way are summed; what lies beyond cannot be reached
    by a double.
    """
    n, k, d = (c.cast("double") for c in (total, marked, drawn))
    spread = F.ceil(12 * F.sqrt(d * k * (n - k) * (n - d) / F.greatest(n * n * (n - 1), F.lit(1.0)))) + 12
    middle = F.floor((d + 1) * (k + 1) / (n + 2))
    low = F.greatest(F.lit(0), marked + drawn - total, middle - spread).cast("long")
    high = F.least(marked, drawn, middle + spread).cast("long")
    middle = F.greatest(low, F.least(high, middle)).cast("long")

    def walk(setup: Column) -> Column:
        low, middle, high = setup["low"], setup["middle"], setup["high"]
        n, k, d = setup["n"], setup["k"], setup["d"]

        def up(x: Column) -> Column:  # odds of x against x - 1
            return (k - x + 1) * (d - x + 1) / (x * (n - k - d + x))

        def summed(steps: Column, ratio) -> Column:
            start = F.struct(F.lit(1.0).alias("p"), F.lit(0.0).alias("sum"))
            return F.aggregate(steps, start, lambda a, x: F.struct((a["p"] * ratio(x)).alias("p"), (a["sum"] + a["p"] * ratio(x)).alias("sum")))["sum"]

        def found(steps: Column, ratio, begin: Column, rest: Column, last: Column) -> Column:
            # the first count at which the summed odds pass ``rest``
            start = F.struct(begin.cast("long").alias("at"), F.lit(1.0).alias("p"), rest.cast("double").alias("rest"))
            return F.aggregate(
                steps, start,
                lambda a, x: F.struct(
                    F.when(a["rest"] > 0, last(x)).otherwise(a["at"]).cast("long").alias("at"),
                    (a["p"] * ratio(x)).alias("p"), (a["rest"] - a["p"] * ratio(x)).alias("rest"),
                ),
            )["at"]

        nothing = F.array().cast("array<long>")
        above = F.when(high > middle, F.sequence(middle + 1, high)).otherwise(nothing)
        below = F.when(middle > low, F.sequence(middle, low + 1, F.lit(-1).cast("long"))).otherwise(nothing)
        more, less = summed(above, up), summed(below, lambda x: 1 / up(x))
        goal = setup["chance"] * (1 + more + less)
        return (
            F.when(goal < 1, middle)
            .when(goal < 1 + more, found(above, up, middle, goal - 1, lambda x: x))
            .otherwise(found(below, lambda x: 1 / up(x), middle, goal - 1 - more, lambda x: x - 1))
        )

    setup = F.struct(
        low.alias("low"), middle.alias("middle"), high.alias("high"),
        n.alias("n"), k.alias("k"), d.alias("d"), chance.alias("chance"),
    )
    return F.transform(F.array(setup), walk)[0]


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split block quotas among ``2 ** levels`` shards.

    ``quotas`` has one row per source: ``number`` (from 0, without gaps) and
    ``blocks``. Returns ``number`` and ``edges``: shard i takes the source's
    blocks from ``edges[i - 1]`` (0 for the first) to below ``edges[i]``.
    """
    nodes = quotas.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("number", "blocks"))), lambda x: x["blocks"]).alias("blocks")
    ).select("blocks", F.lit(0).cast("long").alias("shard"), F.lit(0).alias("level"))

    def draw(state: Column, item: Column) -> Column:
        chance = uniform(F.lit(seed), state["level"], state["shard"], item["i"])
        taken = hypergeometric(state["total"], item["n"], state["drawn"], chance)
        return F.transform(F.array(taken), lambda t: F.struct(
            (state["total"] - item["n"]).alias("total"), (state["drawn"] - t).alias("drawn"),
            state["shard"].alias("shard"), state["level"].alias("level"), F.concat(state["left"], F.array(t)).alias("left"),
        ))[0]

    total = F.aggregate("blocks", F.lit(0).cast("long"), lambda a, x: a + x)
    start = F.struct(
        total.alias("total"), F.floor(total / 2).cast("long").alias("drawn"), F.col("shard"), F.col("level"),
        F.array().cast("array<long>").alias("left"),
    )
    items = F.transform("blocks", lambda n, i: F.struct(n.alias("n"), i.alias("i")))
    left = F.aggregate(items, start, draw)["left"].alias("left")
    halves = F.explode(F.array(
        F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("blocks")),
        F.struct((F.col("shard") * 2 + 1).alias("shard"), F.zip_with("blocks", "left", lambda a, b: a - b).alias("blocks")),
    )).alias("half")
    for _ in range(levels):
        nodes = nodes.select("shard", "blocks", "level", left).select((F.col("level") + 1).alias("level"), halves)
        nodes = nodes.select("level", "half.*").checkpoint()
    split = nodes.select("shard", F.posexplode("blocks").alias("number", "blocks"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("shard", "blocks"))), lambda x: x["blocks"])
    return split.groupBy("number").agg(in_order.alias("blocks")).select("number", F.transform(
        "blocks", lambda _, i: F.aggregate(F.slice("blocks", 1, i + 1), F.lit(0).cast("long"), lambda a, x: a + x)
    ).alias("edges"))


def plan_mix(docs: DataFrame, weights: DataFrame | None, block_words: int, most_repeats: float, levels: int, seed: int) -> DataFrame:
    """One row per source with all that a document needs to know about its part."""
    sizes = docs.select("source", "size", "luck").checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    if weights is None:
        numbered = numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("number") % 3 + 1).cast("int")))
    else:
        named = weights.select(F.col("source").alias("named"), "weight")
        numbered = numbered.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0, ["weight"])
    blocks = F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCKS), F.ceil(F.col("size") / block_words))).cast("long")
    sources = share_targets(numbered.checkpoint(), most_repeats).select(
        F.col("source").alias("of"), "number", F.col("size").alias("source_size"), "target", blocks.alias("blocks"),
        F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("long").alias("passes"),
    ).withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))

    # where in each source the last pass ends: first the block, then the document
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("of")))
    block = F.floor(F.col("luck") * F.col("blocks")).cast("long")
    per_block = placed.groupBy("number", "rest", block.alias("block")).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("number").orderBy("block")) - F.col("size")
    last = per_block.withColumn("before", before).filter("before < rest and before + size >= rest").select(
        F.col("number").alias("in"), F.col("block").alias("cut_block"), "before"
    )
    inside = placed.join(last, (F.col("number") == F.col("in")) & (block == F.col("cut_block")))
    tied = inside.groupBy("number", "rest", "before", "cut_block", "luck").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("number").orderBy("luck")) - F.col("size")
    cuts = tied.withColumn("upto", upto).filter("upto < rest and upto + size >= rest").select(
        F.col("number").alias("in"), "cut_block", F.col("luck").alias("cut"), ((F.col("rest") - F.col("upto")) / F.col("size")).alias("part")
    )
    plan = sources.join(cuts, F.col("number") == F.col("in"), "left").drop("in").checkpoint()
    given = F.col("passes") * F.col("blocks") + F.coalesce(F.col("cut_block") + 1, F.lit(0))
    edges = split_quotas(plan.select("number", given.cast("long").alias("blocks")), levels, seed)
    return plan.join(edges, "number").drop("number")


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, levels: int = 4, block_words: int = 5000, most_repeats: float = 3.0,
    seed: int = 7, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """Add the columns below to every row of ``docs``; none is dropped.

    * ``size`` in words, ``source_size`` and ``target`` of its source,
    * ``draws``: the times the mix takes the document, as structs of ``shard``
      (of ``2 ** levels``), ``words`` (the first so many are taken) and ``place``.

    ``weights`` has one row per (source, weight); sources that it doesn't name
    get nothing. Without it, sources in code point order, null last, weigh 5, 2,
    1, 5 and so on. A null source is a source of its own. Null and empty texts
    have size 0; they are drawn with their block and add no words. Copies of a
    row are taken alike. The columns added replace columns of these names.
    """
    added = {"size", "source_size", "target", "draws"}
    # all columns of the rows are kept in one, so that no name can clash
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in added)).alias("row"),
        F.col(source_column).cast("string").alias("source"), count_words(F.col(text_column)).alias("size"),
        uniform(F.lit(seed), F.col(id_column).cast("string")).alias("luck"),
    )
    plan = plan_mix(rows, weights, block_words, most_repeats, levels, seed)
    block = F.floor(F.col("luck") * F.col("blocks")).cast("long")

    def draw(turn: Column) -> Column:
        last = (
            F.when((block < F.col("cut_block")) | (F.col("luck") < F.col("cut")), F.col("size"))
            .when(F.col("luck") == F.col("cut"), F.round(F.col("size") * F.col("part")).cast("long"))
        )
        number = turn * F.col("blocks") + block
        return F.struct(
            F.size(F.filter("edges", lambda e: e <= number)).alias("shard"),
            F.when(turn < F.col("passes"), F.col("size")).otherwise(last).alias("words"),
            uniform(F.lit(seed), F.col("luck"), turn).alias("place"),
        )

    draws = F.filter(F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), draw), lambda d: d["words"].isNotNull())
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "row.*", "size", "source_size", "target", draws.alias("draws")
    )


def mixed_documents(mixed: DataFrame, columns: list[str], text_column: str = "text") -> DataFrame:
    """The mix itself: one row per time a document is taken, with its text cut to
    the words taken, ordered at random within each shard. ``columns`` are kept."""
    drawn = mixed.select("*", F.explode("draws").alias("draw"))
    # every word with the white space behind it
    words = F.split(F.regexp_replace(text_column, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    first = F.array_join(F.slice(words, F.lit(1), F.col("draw.words").cast("int")), "")
    text = F.when(F.col("draw.words") < F.col("size"), first).otherwise(F.col(text_column))
    kept = [text.alias(c) if c == text_column else F.col(f"`{c}`") for c in columns]
    return drawn.repartition(F.col("draw.shard"), F.floor(F.col("draw.place") * 1000)).sortWithinPartitions("draw.shard", "draw.place").select(*kept)
