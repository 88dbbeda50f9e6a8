"""Find near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Minwise hashing gives every set a
fixed number of tokens; two sets share a token as often as they are similar.
Trees then branch the documents: at each node a document goes to the children
of a few of its tokens, chosen by a hash of the node and the token, so similar
documents choose alike and keep company. Small nodes are compared exhaustively.
Larger ones are compared in blocks of bounded size and branch again, which
separates documents that merely share a passage. Documents that a template holds
together to the last level are compared each with each, block against block.
Each tree finds a pair with some probability; independent trees raise it to the
recall wanted.

Comparisons in the nodes use sketches: a bit table of the whole set, whose
differing bits never outnumber the differing shingles, and for long texts also
the tokens. Every pair that could be similar enough is then confirmed on the
full sets. That happens in two turns, so that a
large group of mutual near copies does not cause a pair for every two of them:
at the first level each document is linked with its likeliest partners, and then
only nodes and pairs that hold different components are looked at, and branch on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsage.llm.components import connect
from tagsage.llm.textbatch import LOWER, NOT_SPACE, Texts, find_words, hash_spans, hash_windows, mix, pieces


@dataclass(frozen=True)
class NearDupSettings:
    """``similarity`` in per cent of the union of two sets.

    ``branching`` is how many children a document enters on average at a node:
    two documents of similarity s share ``branching * s`` of them. With ten
    trees a pair just similar enough is missed in about one case of 10,000 in
    nodes of the third level, and less often above. ``slack`` is how far the
    similarity seen in the tokens may fall short, four standard deviations.
    Sets of more than ``long_set`` shingles fill the bit table, so their tokens
    are compared too. Groups that branching does not part are compared in pairs
    of blocks of about ``block_size`` documents.
    """

    similarity: int = 85
    shingle_words: int = 5
    tokens: int = 128
    trees: int = 10
    branching: float = 1.6
    levels: int = 4
    node_size: int = 2000
    block_size: int = 2000
    slack: float = 0.125
    long_set: int = 2000


#: Bits in the table of a set.
TABLE_BITS = 1024


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in a row, and where each text's begin and end.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer than ``width`` words has one shingle, the whole; without words, none.
    """
    texts.data = LOWER[texts.data]
    words = find_words(texts, NOT_SPACE)
    hashes = hash_spans(texts.data, words.starts, words.ends)
    windows = hash_windows(hashes, width)
    bounds, sets = words.bounds.tolist(), []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(windows[a : b - width + 1]))
        else:
            sets.append(hash_windows(hashes[a:b], b - a) if b > a else windows[:0])
    return np.concatenate([*sets, windows[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def parity_tables(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A table of bits per set, as words of 64: each shingle flips one of them.

    Shingles that two sets share cancel out when their tables are combined, so
    the bits that differ count the other shingles, less those that met in a bit.
    """
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = (mix(shingles) >> np.uint64(54)).astype(np.int64)
    flips = np.bincount(owner * TABLE_BITS + place, minlength=(len(bounds) - 1) * TABLE_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64).reshape(-1, TABLE_BITS // 64)


def most_differing_bits(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """How many bits may differ between the tables of two sets that are similar
    enough, given the sum of their sizes: no more than shingles may, and no more
    than four standard deviations above what that many shingles flip on average.
    """
    shingles = sizes * (1 - similarity) / (1 + similarity)
    left = np.exp(-2 * shingles / TABLE_BITS)
    spread = TABLE_BITS / 4 * (1 - left**2) - shingles * left**2
    return np.minimum(shingles + 1e-6, TABLE_BITS / 2 * (1 - left) + 4 * np.sqrt(np.maximum(spread, 0)) + 1)


def sign_documents(docs: DataFrame, settings: NearDupSettings) -> DataFrame:
    """(``id``, ``n_shingles``, ``digest`` of the whole set, minwise ``tokens``, ``table``, ``sketch``) per document.

    The sketch has the low byte of each token, which is enough to compare two
    sets; only long sets have one.
    """
    factors = mix(np.arange(1, settings.tokens + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                shingles, bounds = shingle_sets(texts, settings.shingle_words)
                counts, filled = np.diff(bounds), np.flatnonzero(np.diff(bounds))
                lowest = np.zeros((len(texts), settings.tokens), np.uint32)
                digest = np.zeros((len(texts), 2), np.uint64)
                if len(filled):
                    heads = bounds[filled]
                    for i, factor in enumerate(factors):
                        lowest[filled, i] = mix(np.minimum.reduceat(shingles * factor, heads)) >> np.uint64(32)
                    digest[filled, 0] = np.add.reduceat(shingles, heads)
                    digest[filled, 1] = np.add.reduceat(mix(shingles), heads)
                long = counts > settings.long_set
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)), pa.array(counts),
                        pa.array([r.tobytes() for r in digest], pa.binary()), pa.array([r.tobytes() for r in lowest], pa.binary()),
                        pa.array([r.tobytes() for r in parity_tables(shingles, bounds)], pa.binary()),
                        pa.array([r.tobytes() if x else None for r, x in zip(lowest.astype(np.uint8), long)], pa.binary()),
                    ],
                    names=["id", "n_shingles", "digest", "tokens", "table", "sketch"],
                )

    return docs.mapInArrow(sign, "id long, n_shingles long, digest binary, tokens binary, table binary, sketch binary")


def choose_paths(members: DataFrame, settings: NearDupSettings) -> DataFrame:
    """Send each (``id``, ``node``, ``tokens``) to the children of the tokens it
    chooses at that node, as (``node``, ``id``)."""
    limit = np.uint64(int(min(settings.branching / settings.tokens, 0.999) * 2**64))
    place = np.arange(settings.tokens, dtype=np.uint64) << np.uint64(32)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                tokens = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint32).reshape(len(part), -1)
                node = part.column(1).to_numpy().view(np.uint64)
                draw = mix(mix(tokens + place) ^ node[:, None])
                row, chosen = np.nonzero(draw < limit)
                child = mix(draw[row, chosen] + np.uint64(1)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(child), part.column(0).take(pa.array(row))], names=["node", "id"])

    return members.select("id", "node", "tokens").mapInArrow(choose, "node long, id long")


def enter_nodes(members: DataFrame, settings: NearDupSettings) -> DataFrame:
    """The children that ``members`` branch to, where they have company: (``node``, ``id``, ``count``)."""
    placed = choose_paths(members, settings).distinct()
    sizes = placed.groupBy("node").count().filter("count > 1").withColumnRenamed("node", "in")
    return placed.join(sizes, F.col("node") == F.col("in")).select("node", "id", "count").checkpoint()


def in_blocks(nodes: DataFrame, settings: NearDupSettings) -> DataFrame:
    """Deal the documents of each node over blocks of about ``node_size``: (``node``, ``block``, ``id``)."""
    blocks = F.ceil(F.col("count") / settings.node_size)
    return nodes.select("node", F.pmod(F.xxhash64("id", "node"), blocks).alias("block"), "id")


def still_apart(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """The nodes that hold documents of more than one component."""
    known = components.withColumnRenamed("id", "of")
    placed = nodes.join(known, F.col("id") == F.col("of"), "left").select("node", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy(F.col("node").alias("in")).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return nodes.join(mixed, F.col("node") == F.col("in"), "left_semi")


def grow_trees(nodes: DataFrame, signed: DataFrame, components: DataFrame, settings: NearDupSettings) -> tuple[DataFrame, DataFrame]:
    """Branch from the first-level ``nodes`` on, as far as they hold documents still to be compared.

    Returns all such nodes in blocks, as (``node``, ``block``, ``id``), and those still large at
    the last level, as (``node``, ``id``). A node whose documents are connected already
    has nothing more to find, so large groups of near copies branch no further.
    """
    levels = []
    for level in range(settings.levels):
        nodes = still_apart(nodes, components).checkpoint()
        levels.append(in_blocks(nodes, settings))
        large = nodes.filter(F.col("count") > settings.node_size)
        if level + 1 == settings.levels or large.isEmpty():
            break
        # a document's tokens travel once, however many nodes it is in
        visited = large.groupBy(F.col("id").alias("of")).agg(F.collect_list("node").alias("nodes"))
        members = signed.join(visited, F.col("id") == F.col("of")).select("id", "tokens", F.explode("nodes").alias("node"))
        nodes = enter_nodes(members, settings)
    return reduce(DataFrame.union, levels), large.select("node", "id")


def pair_blocks(crowded: DataFrame, components: DataFrame, settings: NearDupSettings) -> DataFrame:
    """Bring each two documents of a ``crowded`` node together, as (``node``, ``block``, ``id``).

    Nodes that share documents are one group, so that two documents that meet in
    many nodes are compared once. A group is dealt over blocks, and every two
    blocks meet. Nodes whose documents are all connected already are left out.
    """
    known = components.withColumnRenamed("id", "of")
    placed = crowded.join(known, F.col("id") == F.col("of"), "left").select("node", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy(F.col("node").alias("in")).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    placed = placed.join(mixed, F.col("node") == F.col("in")).select("node", "id", "component")
    # a component stands for all its documents
    links = placed.select(F.col("component").alias("a"), F.col("node").alias("b")).distinct().checkpoint()
    if links.isEmpty():
        return placed.select("node", F.lit(0).cast("long").alias("block"), "id").limit(0)
    groups = connect(links).select(F.col("id").alias("of"), F.col("component").alias("node"))
    members = placed.select("id", "component").distinct().join(groups, F.col("component") == F.col("of")).select("id", "node").checkpoint()
    sizes = members.groupBy(F.col("node").alias("in")).agg(F.ceil(F.count("*") / settings.block_size).alias("blocks"))
    dealt = members.join(sizes, F.col("node") == F.col("in")).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    # a group of one block meets itself; of several, each block meets all others
    other = F.explode(F.expr("if(blocks = 1, array(0L), filter(sequence(0L, blocks - 1), x -> x <> own))"))
    dealt = dealt.select("node", "id", "own", "blocks", other.alias("other"))
    return dealt.select("node", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("block"), "id")


def compare_nodes(nodes: DataFrame, signed: DataFrame, settings: NearDupSettings, components: DataFrame | None = None) -> DataFrame:
    """Pairs (``a``, ``b``) with a > b whose sketches agree well enough, within each block.

    Without ``components``, each document only gets the pair with its likeliest
    partner of smaller id in the block; with them, all pairs between different components.
    """
    places = nodes.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("node", "block")).alias("places"))
    rows = signed.select("id", F.struct("n_shingles", "table", "sketch").alias("signs")).join(places, F.col("id") == F.col("of")).drop("of")
    if components is None:
        rows = rows.withColumn("component", F.col("id"))
    else:
        rows = rows.join(components.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left")
        rows = rows.withColumn("component", F.coalesce("component", "id"))
    rows = rows.select("id", "component", "signs", F.explode("places").alias("place"))
    rows = rows.select("place.node", "place.block", "id", "component", "signs.*")
    rows = rows.repartition("node", "block").sortWithinPartitions("node", "block", "id")
    similarity, every = settings.similarity / 100, components is not None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*rest, batch]).combine_chunks().to_batches()[0] if rest else batch
            node, block = (table.column(i).to_numpy() for i in (0, 1))
            # the last group may go on in the next batch
            ready = int(np.flatnonzero((node != node[-1]) | (block != block[-1]))[-1]) + 1 if (node[0], block[0]) != (node[-1], block[-1]) else 0
            rest = [table.slice(ready)]
            if ready:
                yield from compared(table.slice(0, ready))
        if rest:
            yield from compared(rest[0])

    def compared(table: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        node, block, ids, component = (table.column(i).to_numpy() for i in range(4))
        sizes = table.column(4).to_numpy().astype(float)
        tables = np.frombuffer(b"".join(table.column(5).to_pylist()), np.uint64).reshape(len(table), -1)
        long = table.column(6).is_valid().to_numpy(zero_copy_only=False)
        tokens = np.frombuffer(b"".join(table.column(6).drop_null().to_pylist()), np.uint8).reshape(-1, settings.tokens)
        row = np.cumsum(long) - 1  # of a long set in ``tokens``
        group = np.concatenate([[0], np.cumsum((node[1:] != node[:-1]) | (block[1:] != block[:-1]))])
        best, partner = np.zeros(len(ids)), np.zeros(len(ids), np.int64)
        found, step = [], 1
        low = np.flatnonzero(group[step:] == group[:-step]) if len(ids) > 1 else np.zeros(0, np.int64)
        while len(low):
            for cut in range(0, len(low), 20000):
                i = low[cut : cut + 20000]
                j = i + step
                if every:
                    i, j = i[component[i] != component[j]], j[component[i] != component[j]]
                fit = np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j])
                i, j = i[fit], j[fit]
                both = sizes[i] + sizes[j]
                differ = np.bitwise_count(tables[i] ^ tables[j]).sum(axis=1, dtype=np.int64)
                fit = differ <= most_differing_bits(both, similarity)
                alike = 1 - differ / np.maximum(both, 2 * differ + 1)
                of = np.flatnonzero(fit & long[i] & long[j])
                alike[of] = (tokens[row[i[of]]] == tokens[row[j[of]]]).mean(axis=1)
                fit[of] = alike[of] >= similarity - settings.slack
                if every:
                    found.append(np.stack([ids[j], ids[i]])[:, fit])
                else:
                    better = fit & (alike >= best[j])
                    best[j[better]], partner[j[better]] = alike[better], ids[i[better]]
            step += 1
            low = low[low + step < len(ids)]
            low = low[group[low] == group[low + step]]
        pairs = np.concatenate(found, axis=1) if every and found else np.stack([ids, partner])[:, best > 0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return rows.mapInArrow(compare, "a long, b long").distinct()


def confirm(pairs: DataFrame, docs: DataFrame, settings: NearDupSettings) -> DataFrame:
    """Keep the pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("of")).distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                shingles, bounds = shingle_sets(texts, settings.shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64))],
                    names=["id", "shingles"],
                )

    found = docs.join(wanted, F.col("id") == F.col("of"), "left_semi").mapInArrow(sets, "id long, shingles array<long>").checkpoint()
    one = found.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = found.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    shared = F.size(F.array_intersect("one", "other"))
    union = F.size("one") + F.size("other") - F.col("shared")
    return pairs.join(one, "a").join(other, "b").select("a", "b", shared.alias("shared"), "one", "other").filter(
        F.col("shared") * 100 >= union * settings.similarity
    ).select("a", "b").checkpoint()


def near_duplicates(
    docs: DataFrame, settings: NearDupSettings = NearDupSettings(), id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    and ``kept``, which is true for one document of each group of near duplicates.

    Documents are linked if the shared shingles are at least ``similarity`` per
    cent of all shingles of both; ``component_id`` is the smallest id reachable
    over links. Equal sets are always linked, empty ones never. Rows with one id
    should be copies of one row; they share its result. A row with a null id
    stands alone: it is kept and has no ``component_id``. Ids are integers.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = sign_documents(rows, settings).checkpoint()
    filled = signed.filter("n_shingles > 0 and id is not null")
    signs = ["n_shingles", "tokens", "table", "sketch"]
    # equal sets first: only the smallest id of each goes on
    firsts = filled.groupBy("digest").agg(F.min("id").alias("first"), *(F.first(c).alias(c) for c in signs))
    distinct = firsts.select(F.col("first").alias("id"), *signs).checkpoint()

    roots = F.explode(F.array(*(F.lit(int(r)) for r in mix(np.arange(1, settings.trees + 1, dtype=np.uint64)).view(np.int64))))
    nodes = enter_nodes(distinct.select("id", "tokens", roots.alias("node")), settings)
    likely = compare_nodes(in_blocks(nodes, settings), distinct, settings).checkpoint()
    components = connect(confirm(likely, rows, settings)).checkpoint()
    nodes, crowded = grow_trees(nodes, distinct, components, settings)
    nodes = nodes.union(pair_blocks(crowded, components, settings))
    others = compare_nodes(nodes, distinct, settings, components).checkpoint()
    if not others.isEmpty():
        known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        components = connect(known.union(confirm(others, rows, settings))).checkpoint()

    groups = firsts.select(F.col("digest").alias("of"), "first").join(components, F.col("first") == F.col("id"), "left")
    groups = groups.select("of", F.coalesce("component", "first").alias("component"))
    linked = (F.col("digest") == F.col("of")) & (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    component = F.coalesce("component", "id")
    return signed.join(groups, linked, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
