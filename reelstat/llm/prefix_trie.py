"""The trie of all conversation prefixes: which openings conversations share, and what sharing them would save.

Conversations with the same turns are one class. Their turn ids lie in columns, eight to a row, and ROLLUP over the
columns sums up all prefixes of a row at once. Longer conversations go on in further rows, keyed by the node that the row
before them ends in; a class that no longer shares its node needs no grouping, as each further turn is one more node.

A node is named by its smallest member and its depth. From the depth where a conversation becomes the smallest of
its node it stays so to its end, so all nodes are chains, one for each conversation that is ever the smallest. The
sum over a subtree is then the sum over its members' chains less what lies above it in its own chain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.common import Run, same_text

#: Turns in one row of columns.
WIDTH = 8
#: Numbers of turns, or of conversations, that one group holds at most.
SPAN = 4096
TURNS = [f"t{i}" for i in range(WIDTH)]
NOTHING = hashlib.sha256(b"").hexdigest()

ROLLED_UP = f"""
SELECT block, node, array_compact(array({", ".join(TURNS)})) AS path, {WIDTH} - bit_count(grouping_id()) AS level,
  min(struct(conv_id, n_turns)) AS least, sum(n) AS n_convs, count(*) AS classes, min(struct(n_turns, conv_id)) AS shortest,
  sum(saved) AS saved, sum(leaf) AS leaves
FROM {{rows}}
GROUP BY block, node, ROLLUP({", ".join(TURNS)})
"""


def running_sum(rows: DataFrame, key: str, span: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of ``key`` up to this one.

    ``span`` rises with ``order`` and bounds what one task sorts: whole spans are summed up first.
    """
    rows = rows.withColumns({"_span": span, name: value})
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_first("_span")).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(key, "_span").agg(F.sum(name).alias("_sum"))
    sums = sums.select(F.col(key).alias("_key"), F.col("_span").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn(name, F.sum(name).over(within))
    joined = rows.join(sums, (F.col(key) == F.col("_key")) & F.col("_span").eqNullSafe(F.col("_of")))
    return joined.withColumn(name, F.col(name) + F.col("_before")).drop("_span", "_key", "_of", "_before")


def numbered_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """Adds ``position``, from 1, to rows with ``conv_id`` and ``turn``, a null turn first and equal ones by ``ties``."""
    order = [F.asc_nulls_first("turn"), *map(F.col, ties)]
    return running_sum(turns, "conv_id", F.floor(F.col("turn") / SPAN), order, F.lit(1).cast("long"), "position")


def rolled_up(rows: DataFrame) -> DataFrame:
    """All prefixes of the rows' turns, each with its smallest member and sums over all members."""
    found = rows.sparkSession.sql(ROLLED_UP, rows=rows).where("level > 0 AND size(path) = level")
    return found.select("*", F.col("least.conv_id").alias("conv_id"), (F.col("block") * WIDTH + F.col("level")).alias("depth"))


def digests_of_ids(members: DataFrame) -> DataFrame:
    """``class, ends_sha256``: the digest of the class's ids in decimal, ascending and joined by commas.

    Each task reads ids in order and keeps one open digest, however many ids a class has.
    """
    parts = members.groupBy("class", F.floor(F.col("conv_id") / SPAN).alias("span"))
    parts = parts.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for of, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if of == now:
                    state.update(b",")
                else:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = of, hashlib.sha256()
                state.update(ids.encode())
            yield digests(done)
        if state:
            yield digests([(now, state.hexdigest())])

    def digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], names=["class", "ends_sha256"])

    ordered = parts.repartition("class").sortWithinPartitions("class", "span").select("class", "ids")
    return ordered.mapInArrow(digest, "class bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` (the smallest member) and ``depth`` name the node, ``parent_conv_id`` and ``depth - 1`` its parent (null
    for the root, of depth 0). ``n_convs`` counts members, ``n_children`` nodes below, ``n_leaves`` the childless nodes of the
    subtree, and ``saved_tokens`` sums, over the subtree, the characters of each node's last text that all but one
    member would not need. ``ends_sha256`` is the digest of the members that end here (see ``digests_of_ids``).

    Turns are ordered by ``turn``, null first, and equal numbers by their content's digest; repeated rows are turns of
    their own. A null role or text counts as empty. ``conversations`` names further ids, which may have no turn; rows with
    a null id are passed over. Without any conversation there is no node.
    """
    run = Run(turns.sparkSession, "trie")
    role, text = same_text("role"), same_text("text")
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.struct(F.unhex(F.md5(content)).alias("id"), F.char_length(text).cast("long").alias("chars")).alias("said")
    )
    said = run.save("said", numbered_turns(said, ["said"]).select("conv_id", "position", "said"))
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "position", "said.id")).alias(f"mark{seed}") for seed in (1, 2)]
    each = said.groupBy("conv_id").agg(F.count("*").alias("n_turns"), *marks)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        each = ids.join(each, "conv_id", "full").fillna(0)
    each = run.save("conversations", each)
    kinds = ["n_turns", "mark1", "mark2"]
    classes = run.save("classes", each.groupBy(*kinds).agg(F.min("conv_id").alias("class"), F.count("*").alias("n")))
    root, total = classes.agg(F.min("class"), F.sum("n")).first()
    if root is None:
        return _columns(said.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in NODE]).withColumn("ends_sha256", F.lit("")).limit(0))
    ends = run.save("ends", digests_of_ids(each.join(classes, kinds).select("class", "conv_id")))
    said = said.join(classes.select(F.col("class").alias("conv_id"), "n", "n_turns"), "conv_id")
    said = run.save("turns", said)

    # one row of columns after the other, as long as several classes share a node
    active, tables = classes.where("n_turns > 0").select(F.col("class").alias("conv_id"), F.lit(root).alias("node")), []
    while True:
        block = len(tables)
        own = said.where(F.col("position").between(block * WIDTH + 1, (block + 1) * WIDTH)).join(active, "conv_id")
        at = [F.max(F.when(F.col("position") == block * WIDTH + 1 + i, F.col("said"))).alias(t) for i, t in enumerate(TURNS)]
        own = own.groupBy("conv_id", "node", "n", "n_turns").agg(*at).withColumn("block", F.lit(block).cast("long"))
        tables.append(run.save(f"row-{block}", own))
        nodes = rolled_up(tables[-1].withColumns({"saved": F.lit(0), "leaf": F.lit(0)}))
        shared = nodes.where((F.col("level") == WIDTH) & (F.col("classes") > 1)).select("path", F.col("node").alias("old"), F.col("conv_id").alias("new"))
        on = [F.col("node") == F.col("old"), F.array(*TURNS) == F.col("path")]
        more = tables[-1].where(F.col("n_turns") > (block + 1) * WIDTH)
        active = run.save(f"active-{block}", more.join(shared, on).select("conv_id", F.col("new").alias("node")))
        if active.isEmpty():
            break
    rows = reduce(DataFrame.unionByName, tables)

    nodes = run.save("nodes", rolled_up(rows.withColumns({"saved": F.lit(0), "leaf": F.lit(0)})))
    last = rows.groupBy("conv_id").agg(((F.max("block") + 1) * WIDTH).alias("grouped"))
    alone = run.save("alone", said.join(last, "conv_id").where("position > grouped"))
    saving = (F.col("n_convs") - 1) * F.element_at("path", -1)["chars"]
    chains = nodes.select("conv_id", saving.alias("saved"), F.lit(0).alias("leaf"))
    chains = chains.unionByName(alone.select("conv_id", ((F.col("n") - 1) * F.col("said.chars")).alias("saved"), (F.col("position") == F.col("n_turns")).cast("int").alias("leaf")))
    single = nodes.where("classes = 1 AND shortest.n_turns = depth").select("conv_id", F.lit(0).cast("long").alias("saved"), F.lit(1).alias("leaf"))
    chains = run.save("chains", chains.unionByName(single).groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")))

    # a chain hangs on the node above its first one
    first = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "block", "node", "level", "path")).alias("top")).select("conv_id", "top.*")
    above = nodes.where("classes > 1").select("block", "node", "path", F.col("conv_id").alias("above"))
    first = first.withColumn("path", F.slice("path", 1, F.col("level") - 1)).join(above, ["block", "node", "path"], "left")
    first = run.save("first", first.select("conv_id", "depth", F.coalesce("above", "node").alias("parent_conv_id")))
    hanging = first.where("parent_conv_id <> conv_id").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("hanging"))

    summed = rolled_up(rows.join(chains, "conv_id", "left").fillna(0, ["saved", "leaf"]))
    ended = F.when(F.col("shortest.n_turns") == F.col("depth"), F.col("shortest.conv_id"))
    summed = summed.select("conv_id", "depth", "n_convs", F.col("least.n_turns").alias("n_turns"), "saved", "leaves", saving.alias("own"), ended.alias("class"))
    top = classes.agg(F.min(F.struct("class", "n_turns"))["n_turns"].alias("n_turns"), F.min(F.when(F.col("n_turns") == 0, F.col("class"))).alias("class"))
    top = top.crossJoin(chains.agg(F.coalesce(F.sum("saved"), F.lit(0)).alias("saved"), F.greatest(F.coalesce(F.sum("leaf"), F.lit(0)), F.lit(1)).alias("leaves")))  # one row each
    top = top.withColumns({"conv_id": F.lit(root), "depth": F.lit(0).cast("long"), "n_convs": F.lit(total), "own": F.lit(0).cast("long")})
    grouped = summed.unionByName(top).join(hanging, ["conv_id", "depth"], "left").join(first, ["conv_id", "depth"], "left")
    rest = alone.join(chains, "conv_id").select(
        "conv_id", F.col("position").alias("depth"), F.col("n").alias("n_convs"), "n_turns", "saved", F.lit(1).cast("long").alias("leaves"),
        ((F.col("n") - 1) * F.col("said.chars")).alias("own"), F.when(F.col("position") == F.col("n_turns"), F.col("conv_id")).alias("class"),
    )
    every = run.save("all", grouped.unionByName(rest, allowMissingColumns=True))
    every = running_sum(every, "conv_id", F.floor(F.col("depth") / SPAN), [F.col("depth")], F.col("own"), "above")
    every = every.join(ends, "class", "left").withColumns({
        "parent_conv_id": F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")),
        "n_children": F.coalesce("hanging", F.lit(0)) + (F.col("depth") < F.col("n_turns")).cast("long"),
        "n_leaves": F.col("leaves"), "saved_tokens": F.col("saved") - F.col("above") + F.col("own"),
        "ends_sha256": F.coalesce("ends_sha256", F.lit(NOTHING)),
    })
    return _columns(every)


NODE = ["depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _columns(nodes: DataFrame) -> DataFrame:
    return nodes.select("conv_id", *[F.col(c).cast("long").alias(c) for c in NODE], "ends_sha256")
