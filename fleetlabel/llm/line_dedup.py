"""Line de-duplication: repeated and slightly changed lines across all documents.

Lines are normalised (letter case, white space, digits).  Each is filed under the lowest hashes among
its runs of characters, and two lines that share one of these are candidates; short lines must share two.
An edit changes only the runs that it touches, so similar lines keep most of their lowest hashes.
Candidates are verified by edit similarity, links are merged into groups, and one occurrence per group stays.

Where many lines share a hash, each is first tried against one of them, in rounds that merge components.
All lines of different components that share a hash are then compared with each other, so a family of similar
lines does not become all its pairs.  Those of a common phrase do; they are screened by their words' initials first.

Only built-in expressions are used.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.operators.components import component_labels
from fleetlabel.session import discard_run_dir

#: Least edit similarity of linked lines, in percent of the longer one.
SIMILAR = 80
#: Row lists up to this length are broadcast to find their texts; longer ones meet them in a shuffle.
BROADCAST_ROWS = 1_000_000
#: An entry with more lines is crowded.
CROWDED_ABOVE = 24
#: Star rounds go on while more than one in this many of their pairs is a link.
WORTHWHILE = 10
#: Hashes that stand for a line.
LOWEST = 12
#: Characters in a run.  Long runs are rare enough to tell lines apart by one of them; shorter lines need shorter ones
#: to survive an edit, and the shortest lines two of them.
LONG_RUN, RUN, SHORT_RUN, SHORTEST_RUN = 20, 12, 7, 5
#: Lengths from which lines are compared by long, middle and short runs; below, by the shortest.  Lines that
#: may be similar to some across such a border are compared in both ways.
LONG_FROM, MIDDLE_FROM, SHORT_FROM = 100, 40, 25
#: Lines below this length may differ from similar ones in two characters at most: they meet on what is left without these.
TINY_BELOW = 12
#: Least edit similarity of the initials of long candidates, in percent.  An edit of the line seldom changes more than one of them.
SIMILAR_INITIALS = 70
#: Lines with longer words on average, as in text without spaces, are compared without initials.
LONG_WORDS = 12
#: Lines of a crowded block that one task compares with all others of the block.
PART = 256
#: Longest piece of a word, with the space after it, that is compared as a whole.
PIECE = 9


def _runs(size: int) -> str:
    """Pattern of the runs that start at a word, or at a character that has no space soon after it, as in text without spaces."""
    return f"(?s)(?=(.{{{size}}}))(?:[^ ]{{0,{RUN - 1}}}+ |.)"


def normalised(line: Column) -> Column:
    """Lower case, numbers as 0, and single spaces; white space that is a single space already is left as it is."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), r"\s{2,}|[\t\n\x0B\f\r]", " "))


def _lines(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(id, line_no, line) of every line that is not blank, normalised; lines are numbered from 0."""
    return (docs.select(F.col(key).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
            .filter(F.col("line").rlike(r"\S")).withColumn("line", normalised(F.col("line"))))


def lowest_hashes(line: str, runs: str) -> str:
    """SQL for the lowest distinct hashes among the runs of ``line`` that the pattern ``runs`` finds, in order."""
    return f"slice(sort_array(array_distinct(transform(regexp_extract_all({line}, '{runs}', 1), r -> xxhash64(r)))), 1, {LOWEST})"


def _shortened(text: str, at: str) -> str:
    """SQL for all strings that are ``text`` without one character."""
    return f"transform(sequence(1, length({text})), {at} -> concat(left({text}, {at} - 1), substring({text}, {at} + 1)))"


def blocks() -> Column:
    """The blocks under which a ``line`` meets similar ones, by its length: single runs, pairs of short ones, or the line without up to two characters."""
    one, two = _shortened("line", "i"), f"flatten(transform({_shortened('line', 'i')}, s -> {_shortened('s', 'j')}))"
    pairs = lambda size: f"""flatten(transform(array({lowest_hashes('line', f'(?s)(?=(.{{{size}}}))')}), low ->
        flatten(transform(low, (x, i) -> transform(slice(low, i + 2, {LOWEST}), y -> xxhash64(x, y))))))"""
    tiny = f"array_distinct(transform(concat(array(line), {one}, if(length(line) >= 8, {two}, array())), r -> xxhash64(r)))"
    below = lambda border: f"length(line) * {SIMILAR} <= {border * 100}"
    when = lambda test, found: f"if({test}, {found}, cast(array() AS array<bigint>))"
    long = when(f"length(line) >= {LONG_FROM}", lowest_hashes("line", _runs(LONG_RUN)))
    middle = when(f"length(line) >= {MIDDLE_FROM} AND {below(LONG_FROM)}", lowest_hashes("line", _runs(RUN)))
    short = when(f"length(line) >= {SHORT_FROM} AND {below(MIDDLE_FROM)}", pairs(SHORT_RUN))
    shortest = when(f"length(line) >= {TINY_BELOW} AND {below(SHORT_FROM)}", pairs(SHORTEST_RUN))
    return F.expr(f"if({below(LONG_FROM)}, concat({long}, {middle}, {short}, {shortest}, {when(f'length(line) >= 4 AND {below(TINY_BELOW)}', tiny)}), {long})")


def _labelled(entries: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add ``label``, the component found so far; a line without links is its own."""
    if labels is None:
        return entries.withColumn("label", F.col("node"))
    return entries.join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")


#: Lengths that allow enough similarity.
_FITS = f"{SIMILAR} * greatest(length, m) <= 100 * least(length, m)"


def _star_pairs(labelled: DataFrame) -> DataFrame:
    """Each line with the head of its entry, when that is in another component."""
    heads = labelled.groupBy("block").agg(F.min(F.struct("label", "node", "length")).alias("head"))
    return (labelled.join(heads, "block").filter("label > head.label").withColumn("m", F.col("head.length"))
            .filter(_FITS).select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct())


def _remaining_pairs(labelled: DataFrame, texts: DataFrame, tasks: int) -> DataFrame:
    """All pairs of lines of different components that share a block.

    The pairs of a crowded block, such as that of a common phrase, are screened where they meet and only the likely ones
    go on.  Its lines are dealt out, so that no task has all pairs of a block."""
    apart = labelled.groupBy("block").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    level = labelled.join(apart.select("block", "n"), "block")
    other = {"node": "b", "length": "m", "label": "label_b", "initials": "q", "short": "t", "own": "own_b"}
    differ = f"node < b AND label != label_b AND {_FITS}"
    few, many = level.filter(F.col("n") <= CROWDED_ABOVE).drop("n"), level.filter(F.col("n") > CROWDED_ABOVE)
    about = (many.groupBy("node").agg(F.sort_array(F.collect_set("block")).alias("own"))  # at most a few dozen
             .join(texts.select("node", "initials", F.expr(f"if(length(line) < {LONG_FROM}, line, NULL)").alias("short")), "node"))
    many = many.join(about, "node").withColumn("parts", F.expr(f"cast(ceil(n / {PART}) AS int)")).drop("n")
    dealt = many.withColumn("part", F.expr("cast(pmod(node, parts) AS int)")).drop("parts").repartition(tasks, "block", "part")
    spread = many.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts").withColumnsRenamed(other).repartition(tasks, "block", "part")
    once = "array_intersect(own, own_b)[0] = block"  # lines that share several crowded blocks are compared in the first
    likely = dealt.join(spread, ["block", "part"]).filter(differ).filter(once).filter(may_be_similar("initials", "q") & may_be_similar("short", "t"))
    close = few.join(few.withColumnsRenamed(other), "block").filter(differ)
    return close.select(F.col("node").alias("a"), "b").unionByName(likely.select(F.col("node").alias("a"), "b")).distinct()


def initials() -> Column:
    """The first letters of the words of a long ``line``, a far shorter text to compare; NULL for other lines."""
    return F.expr(f"if(length(line) BETWEEN {LONG_FROM} AND {LONG_WORDS} * size(split(line, ' ')), regexp_replace(line, '([^ ])[^ ]*+ ?', '$1'), NULL)")


def may_be_similar(p: str, q: str) -> Column:
    """Whether lines with these initials need to be compared."""
    return F.expr(f"{p} IS NULL OR {q} IS NULL OR levenshtein({p}, {q}, cast(greatest(length({p}), length({q})) * {(100 - SIMILAR_INITIALS) / 100} AS int)) >= 0")


def pieces() -> Column:
    """A long ``line`` with one character for each word, or for each piece of a longer word; NULL where ``initials`` are."""
    found = f"regexp_extract_all(line, '[^ ]{{1,{PIECE - 1}}} ?| ', 0)"
    return F.expr(f"if(initials IS NULL, NULL, decode(unhex(array_join(transform({found}, w -> hex(16384 + pmod(xxhash64(w), 16384))), '')), 'UTF-16BE'))")


def similar(x: str, y: str, v: str, w: str) -> Column:
    """Whether two lines have enough edit similarity; ``v`` and ``w`` are their pieces.

    The cost of an edit distance grows with the product of the lengths.  Long lines are therefore compared by pieces first:
    a changed piece is no more edits than it has characters, so lines that differ in few enough pieces are
    similar.  One piece less is allowed, since two may have the same code.  A tight bound is cheaper still and tried before wider ones."""
    allowed = f"greatest(length({x}), length({y})) * {100 - SIMILAR} / 100"
    changed = f"cast({allowed} / {PIECE} AS int) - 1"
    few = " OR ".join(f"levenshtein({v}, {w}, cast(({changed}) / {part} AS int)) >= 0" for part in (64, 8, 1))
    return F.expr(f"coalesce({changed} >= 0 AND ({few}), false) OR levenshtein({x}, {y}, cast({allowed} AS int)) >= 0")


def repeated_lines(spark: SparkSession, docs: DataFrame, work_dir: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The occurrences to drop: ``key``, ``line_no`` (from 0), ``keep_id``, ``keep_line_no``.

    Lines belong to one group when they are equal after normalisation, or linked by a chain of
    candidates with edit similarity of 0.8 or more.  Of each
    group the first occurrence (by ``key``, then line) stays.  Blank lines and NULL texts are
    left alone; rows that repeat a key and text count as one document.
    """
    save = lambda df, name: (df.write.parquet(f"{work_dir}/{name}"), spark.read.parquet(f"{work_dir}/{name}"))[1]
    node, tasks = F.xxhash64("line"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = _lines(docs, text, key).select("id", "line_no", "line", node.alias("node"), F.length("line").alias("length"))
    lines = save(keyed.withColumn("blocks", blocks()).drop("line"), "lines")
    nodes = save(lines.groupBy("node").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("copies")), "nodes")
    listed = lambda df: F.broadcast(df) if df.count() <= BROADCAST_ROWS else df

    filed = lines.select(F.explode("blocks").alias("block"), "node", "length")
    shared = save(filed.groupBy("block").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("block"), "shared")
    entries = save(filed.join(listed(shared), "block", "left_semi").distinct(), "entries")
    places = save(lines.select("id", "line_no", "node"), "places")
    discard_run_dir(spark, f"{work_dir}/lines")  # the blocks of all lines take far more room
    met = save(entries.select("node").distinct(), "met")
    holders = save(nodes.join(met, "node").select(F.col("first.id").alias("holder")).distinct(), "holders")
    held = docs.select(key, text).join(listed(holders), F.col(key).eqNullSafe(F.col("holder")), "left_semi")
    texts = save(_lines(held, text, key).select(node.alias("node"), "line").join(listed(met), "node", "left_semi").dropDuplicates(["node"])
                 .withColumn("initials", initials()).withColumn("pieces", pieces()), "texts")

    def verify(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones among ``pairs`` (a, b)."""
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        own = texts.join(listed(ends), "node", "left_semi").select("node", "line", "initials", "pieces")
        # Many pairs share their second line, the head of a family; dealt by the first one, all tasks have lines to compare.
        both = pairs.join(own.toDF("b", "y", "q", "w"), "b").repartition(tasks, "a").join(own.toDF("a", "x", "p", "v"), "a")
        return save(both.filter(may_be_similar("p", "q")).filter(similar("x", "y", "v", "w")).select("a", "b"), f"links_{name}")

    # Large families first: their lines are tried against one head per entry, not against each other.
    labels, links = None, spark.createDataFrame([], "a long, b long")
    shared = entries.groupBy("block").count()
    crowded = shared.filter(F.col("count") > CROWDED_ABOVE).select("block")
    if not crowded.isEmpty():
        members = save(entries.join(listed(crowded), "block", "left_semi"), "members")
        for i in count():
            pairs = save(_star_pairs(_labelled(members, labels)), f"pairs_{i}")
            found = verify(pairs, str(i))
            links = links.unionByName(found)
            labels = save(component_labels(spark, links, f"{work_dir}/components_{i}"), f"labels_{i}")
            if found.count() * WORTHWHILE <= pairs.count():
                break
        closed = save(_labelled(members, labels).groupBy("block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
                      .filter("low = high").select("block"), "closed")
        entries = entries.join(listed(closed), "block", "left_anti")
    links = links.unionByName(verify(save(_remaining_pairs(save(_labelled(entries, labels), "labelled"), texts, tasks), "pairs"), "rest"))
    discard_run_dir(spark, f"{work_dir}/texts")
    labels = component_labels(spark, links, f"{work_dir}/components")
    groups = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    keep = groups.groupBy("component").agg(F.min("first").alias("keep"), F.sum("copies").alias("copies")).filter("copies > 1")
    dropped = groups.select("node", "component").distinct().join(keep.select("component", "keep"), "component").select("node", "keep")
    return (places.join(dropped, "node").filter("NOT (id <=> keep.id AND line_no = keep.line_no)")
            .select(F.col("id").alias(key), "line_no", F.col("keep.id").alias("keep_id"), F.col("keep.line_no").alias("keep_line_no")))


def drop_lines(docs: DataFrame, repeated: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` found; all columns are kept."""
    own = repeated.groupBy(F.col(key).alias("_key")).agg(F.collect_set("line_no").alias("_lines"))
    left = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_lines", i))
    return (docs.join(own, docs[key] == own["_key"], "left")
            .withColumn(text, F.when(F.col("_lines").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))).select(docs.columns))
