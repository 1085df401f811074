"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts form a group that moves as one.  Groups are linked
when their texts open with the same words, as near copies and revisions mostly
do.  Shard sizes differ by one row at most.

The start deals out groups from the largest to the smallest, each where a whole
group fits, so fewer groups are cut than there are shards.  Then linked groups
move, round by round, to the shard that most rows of their neighbours are in.
A shard takes as many rows as it has unlinked ones to give away, and full shards
exchange equal numbers of rows.  Every move brings more links together than it
cuts; it ends when no move is left.

The rounds work on one row per group and shard, whatever the size of a group, and
only on groups whose links are cut.  Unlinked rows fill the space that is left.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewise.llm.tables import read
from pipewise.operators.ordering import rank_within
from pipewise.session import materialize

OPENING = 8  # words
HOT = 1000  # a key with more than this part of all rows is joined by broadcast; there are fewer such keys than this


def place(groups: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Runs of rows and their places: group size, first row, end row and shard.

    ``groups`` holds sizes and their numbers of groups, ``room`` the rows that each shard takes.
    Rows are numbered from 0 by descending group size, those of one group side by side.
    """
    shards, room, runs, row = len(room), list(room), [], 0

    def put(size: int, rows: int, s: int) -> None:
        nonlocal row
        runs.append((size, row, row + rows, s))
        row, room[s] = row + rows, room[s] - rows

    for size, count in sorted(groups, reverse=True):
        while count and (fits := sorted((s for s in range(shards) if room[s] >= size), key=lambda s: -room[s])):
            share = max(1, count // len(fits))
            for s in fits[:count]:
                take = min(share, room[s] // size)
                put(size, take * size, s)
                count -= take
        for _ in range(count):
            left = size
            while left:
                s = max(range(shards), key=lambda s: room[s])
                part = min(left, room[s])
                put(size, part, s)
                left -= part
    return runs


def _with(df: DataFrame, facts: DataFrame, key: str, rows: str, total: int) -> DataFrame:
    """Left join on ``key``; the few keys with many ``rows`` are broadcast, so none fills a task."""
    hot = F.broadcast(facts.filter(F.col(rows) * HOT > total)).withColumnRenamed(key, "__hot")
    rest = facts.filter(F.col(rows) * HOT <= total).withColumnRenamed(key, "__rest")
    names = [c for c in facts.columns if c != key]
    first = df.join(hot, F.col(key) == F.col("__hot"), "left").select(*df.columns, "__hot", *[F.col(c).alias(f"__{c}") for c in names])
    # Rows that are served get a key of their own, which matches nothing and spreads them.
    other = F.when(F.col("__hot").isNull(), F.col(key).cast("string")).otherwise(F.concat(F.lit("\0"), F.monotonically_increasing_id()))
    both = first.withColumn("__key", other).join(rest, F.col("__key") == F.col("__rest").cast("string"), "left")
    return both.select(*df.columns, *[F.coalesce(f"__{c}", c).alias(c) for c in names])


def admitted(wishes: dict[tuple[int, int, int], int], free: list[int]) -> dict[tuple[int, int, int], int]:
    """How many pieces may move, by ``(shard, to, size)``: as many as come back in exchange, and what free room takes."""
    allowed, free = {}, list(free)
    for (a, b, size), count in sorted(wishes.items(), key=lambda w: (-w[0][2], w[0])):
        back = min(count, wishes.get((b, a, size), 0))
        more = min(count - back, free[b] // size)
        free[b] -= more * size
        if back + more:
            allowed[a, b, size] = back + more
    return allowed


def propagate(pieces: DataFrame, free: list[int]) -> DataFrame:
    """Bring linked pieces together: ``pieces`` has ``link``, ``g``, ``home``, ``shard`` and the count ``c`` of rows.

    ``free`` is the number of rows that each shard may still take.  In a round, all pieces of a link wish to go to one shard,
    the one with most of its rows among those with room, or else the one with most of all.  Only pieces in shards with fewer
    of the link's rows move, each as a whole, so every move leaves fewer links cut and the rounds end.
    """
    spark, free = pieces.sparkSession, list(free)
    place_ = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
    while True:
        held = pieces.groupBy("link", "shard").agg(F.sum("c").alias("n"))
        room = F.element_at(F.array(*[F.lit(f > 0) for f in free]), F.col("shard") + 1)
        links = held.groupBy("link").agg(F.max(place_).alias("most"), F.min(place_).alias("least"), F.max(F.when(room, place_)).alias("open"))
        best = F.when(F.col("open") > F.col("least"), F.col("open")).otherwise(F.col("most"))
        cut = links.filter("most.shard != least.shard").select("link", best.alias("best"))
        leaving = materialize(
            held.join(cut, "link").filter(place_ < F.col("best"))
            .select(F.concat_ws(":", "shard", "link").alias("at"), F.col("best.shard").alias("to"), "n"))
        total = leaving.agg(F.sum("n")).first()[0]
        if not total:
            return pieces
        wishing = materialize(
            _with(pieces.withColumn("at", F.concat_ws(":", "shard", "link")), leaving, "at", "n", total)
            .filter("to IS NOT NULL").select("link", "g", "home", "shard", "to", "c"))
        wishes = {(r["shard"], r["to"], r["c"]): r["count"] for r in wishing.groupBy("shard", "to", "c").count().collect()}
        allowed = admitted(wishes, free)
        if not allowed:
            return pieces
        for (a, b, size), count in allowed.items():
            free[a] += size * count
            free[b] -= size * count
        limits = spark.createDataFrame([(*k, n) for k, n in allowed.items()], "shard int, to int, c long, allowed long")
        queue = rank_within(wishing, ["shard", "to", "c"], [F.col("link"), F.col("g"), F.col("home")])
        moves = queue.join(F.broadcast(limits), ["shard", "to", "c"]).filter("rank <= allowed").select("g", "home", "to")
        pieces = materialize(
            pieces.join(moves, ["g", "home"], "left").select("link", "g", "home", F.coalesce("to", "shard").alias("shard"), "c"))


def shard_rows(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``g``, the key of their group, ``link`` (text), which is the same
    for all rows of a group and for groups that should be close, and a ``doc_id``.

    Without ``link`` only groups count.  Shards hold equal numbers of rows, or one more; slots are numbered from 0
    without gaps.  Null keys are a key like any other.  An empty table stays empty.  Columns that
    begin with two underscores, ``shard`` and ``slot`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot") and not c.startswith("__")]
    link = F.coalesce("link", F.lit("")) if "link" in kept else F.coalesce("g", F.lit(""))
    docs = docs.select(*kept).withColumn("g", F.coalesce("g", F.lit(""))).withColumn("__link", link)
    groups = materialize(docs.groupBy("g").agg(F.count(F.lit(1)).alias("__size"), F.min("__link").alias("link")))
    n = groups.agg(F.sum("__size")).first()[0] or 0
    quotas = [n // shards + (s < n % shards) for s in range(shards)]
    linked = groups.groupBy("link").agg(F.sum("__size").alias("__linked")).filter("__linked > 1")
    known = _with(groups.withColumnRenamed("link", "__l"), linked.withColumnRenamed("link", "__l"), "__l", "__linked", n).filter("__linked > 1")
    sized = _with(docs, materialize(known.select("g", "__size", "__linked")), "g", "__size", n)
    sized = sized.withColumn("__size", F.coalesce("__size", F.lit(1))).withColumn("__alone", F.col("__linked").isNull())
    order = [F.col("__size").desc(), F.col("__alone"), F.col("__link"), F.col("g"), F.col("doc_id")]
    row = F.col("__rank") - 1
    counts = [(r["__size"], r["count"]) for r in groups.groupBy("__size").count().collect()]  # few: sizes add up to the rows
    runs = docs.sparkSession.createDataFrame(place(counts, quotas), "__of long, __first long, __end long, __home int")
    dealt = materialize(
        rank_within(sized, [], order, rank_col="__rank")
        .join(F.broadcast(runs), (F.col("__size") == F.col("__of")) & (row >= F.col("__first")) & (row < F.col("__end")))
        .select(*kept, "__link", "__alone", "__rank", "__home"))

    together = dealt.filter("NOT __alone")
    pieces = together.groupBy(F.col("__link").alias("link"), "g", F.col("__home").alias("home")).agg(F.count(F.lit(1)).alias("c"))
    pieces = materialize(pieces.withColumn("shard", F.col("home")))
    pieces = propagate(pieces, _free(pieces, quotas))
    moved = materialize(pieces.filter("home != shard").select(
        F.concat_ws(":", "home", "g").alias("__piece"), F.col("shard").alias("__to"), F.col("c").alias("__rows")))
    together = _with(together.withColumn("__piece", F.concat_ws(":", "__home", "g")), moved, "__piece", "__rows", n)
    together = rank_within(together.withColumn("shard", F.coalesce("__to", "__home")), ["shard"], order[2:], rank_col="slot")

    free = _free(pieces, quotas)
    ends = list(accumulate(free, initial=n - sum(free)))  # rows without links have the last ranks
    fill = [(s, ends[s], ends[s + 1], quotas[s] - free[s]) for s in range(shards)]
    fill = docs.sparkSession.createDataFrame(fill, "shard int, __from long, __until long, __taken long")
    alone = dealt.filter("__alone").join(F.broadcast(fill), (row >= F.col("__from")) & (row < F.col("__until")))
    return (
        together.select(*kept, "shard", (F.col("slot") - 1).alias("slot"))
        .unionByName(alone.select(*kept, "shard", (F.col("__taken") + row - F.col("__from")).alias("slot")))
    )


def _free(pieces: DataFrame, quotas: list[int]) -> list[int]:
    """Rows that each shard can take besides its pieces."""
    load = {r["shard"]: r["c"] for r in pieces.groupBy("shard").agg(F.sum("c").alias("c")).collect()}
    return [q - load.get(s, 0) for s, q in enumerate(quotas)]


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal row counts: equal texts together, and texts with one opening where there is room."""
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = read(spark, root, "documents").select("doc_id", text).select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.concat_ws(":", F.xxhash64("text"), F.hash("text"), F.octet_length("text")).alias("g"),
        F.xxhash64(F.substring_index("text", " ", OPENING)).cast("string").alias("link"))
    return shard_rows(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
