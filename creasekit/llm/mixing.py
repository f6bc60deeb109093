"""Mixing sources to target weights by entropy balancing.

Each source has a target of words.  The rates at which its documents are taken
stay as close as they can to one each (in relative entropy) while their words add up
to the target; such rates are exponential in a document's size, with one
multiplier per source and a ceiling.  Newton steps over the corpus find the
multipliers.  Rates are then rounded to whole copies.  A source's largest documents
come first, one after the other, as each of them can miss the target by much.  The
others get new rates for what is left of the target; a number drawn from a hash of
the document decides, and a cut per source on these numbers makes the copies'
words meet it.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, read_table, stored

MOST = 2  # no document is taken more often
STEPS = 40
CLOSE = 1e-4  # a multiplier is found when its words are so near the target
CUTS = 4096
EXTRAS = 4
LARGE = "size * 100 > source_size"  # fewer than a hundred documents of a source

# How often a document is taken on average, given its source's multiplier; aim is
# the number of words to take from documents that have room words.
RATE = f"""case when aim <= 0 then 0D when aim >= {MOST} * room then {MOST}D
           else least({MOST}D, exp(least(multiplier * size / mean_size, 50D))) end"""


def measured(documents: DataFrame) -> DataFrame:
    """documents with a struct column `measured`: size in words, and the hash that draws for the document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return documents.withColumn("measured", F.struct(size.alias("size"), F.xxhash64("doc_id", "text").alias("draw")))


def source_targets(sources: DataFrame, weights: tuple[int, ...], budget: float) -> DataFrame:
    """Add to each source (source, source_size) its target of words.

    Sources in code-point order, null last, weigh weights in turn and share
    budget times all words.  No target exceeds MOST times its source's words; what
    is over is shared by weight among the others, until none exceeds it.  The
    result is one common level of words per weight, except for sources whose
    ceiling lies below it.  In the order of ceiling per weight, the level is the
    first that the source at hand can take when all before it are full.
    """
    # Windows over one row per source, not over documents.
    ordered = "over (order by ceiling / weight, source rows between unbounded preceding and 1 preceding)"
    return (sources
            .withColumn("place", F.expr("row_number() over (order by source asc nulls last)").cast("int"))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
            .withColumn("ceiling", F.lit(MOST) * F.col("source_size"))
            .selectExpr("*", f"({budget} * sum(source_size) over () - coalesce(sum(ceiling) {ordered}, 0))"
                             f" / (sum(weight) over () - coalesce(sum(weight) {ordered}, 0)) as level")
            .selectExpr("*", "max(if(level <= ceiling / weight, level, null)) over () as common")
            .withColumn("target", F.expr("cast(least(ceiling, coalesce(common * weight, ceiling)) as double)"))
            .drop("place", "weight", "ceiling", "level", "common"))


def same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, null equal to null; right's source column goes."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, left["source"].eqNullSafe(other["_source"]), how).drop("_source")


def find_multipliers(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source the multiplier at which the rates' words meet its aim.

    counts (source, size, n) has the number of documents of each size, so a step
    moves no more rows than there are sizes.  A Newton step that leaves the
    interval known to hold the answer is replaced by that interval's middle.
    """
    state = stored(targets.selectExpr("*", "0D as multiplier", "-1e6D as low", "1e6D as high",
                                      f"aim > 0 and aim < {MOST} * room as open"), "multipliers")
    for _ in range(STEPS):
        if state.where("open").isEmpty():
            break
        sums = (same_source(counts, state.where("open")).withColumn("rate", F.expr(RATE)).groupBy("source")
                .agg(F.expr("sum(n * size * rate) as words"),
                     F.expr(f"sum(if(rate < {MOST}, n * size * size / mean_size * rate, 0)) as slope")))
        moved = (same_source(state, sums, "left")
                 .withColumn("low", F.expr("if(words < aim, multiplier, low)"))
                 .withColumn("high", F.expr("if(words > aim, multiplier, high)"))
                 .withColumn("open", F.expr(f"open and abs(words - aim) > {CLOSE} * aim"))
                 .withColumn("newton", F.expr("multiplier + (aim - words) / nullif(slope, 0)"))
                 .withColumn("multiplier", F.expr("case when not open then multiplier when newton > low and newton < high "
                                                  "then newton else (low + high) / 2 end")))
        state = stored(moved.select(state.columns), "multipliers")
    return state.drop("low", "high", "open")


def settle_large(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Decide on each source's large documents; aim and room become what is left for the others.

    From the largest on, a document is taken as often as leaves the smaller ones an
    aim that they can meet, and of such numbers the one that keeps closest to the
    rates.  The new column large holds a document's draw once for each copy.
    """
    large = (with_rates(documents, plan).where(LARGE).groupBy("source", "size", "measured.draw")
             .agg(F.expr("cast(sum(size) as double) as words"), F.first("rate").alias("rate"))
             .groupBy("source").agg(F.expr("sort_array(collect_list(struct(size, draw, words, rate)), false) as found")))
    # Rows that repeat a document are taken alike, so words counts them all.
    start = "struct(0D as beyond, 0D as off, aim, cast(room as double) as room, aim as due, cast(array() as array<bigint>) as large)"
    choice = f"""array_min(transform(sequence(0, {MOST}), n -> struct(
        greatest(0D, s.aim - n * d.words - {MOST} * (s.room - d.words), n * d.words - s.aim) as beyond,
        abs(s.aim - n * d.words - (s.due - d.rate * d.words)) as off,
        s.aim - n * d.words as aim, s.room - d.words as room, s.due - d.rate * d.words as due,
        concat(s.large, array_repeat(d.draw, n)) as large)))"""
    settled = (same_source(plan, large, "left")
               .withColumn("settled", F.expr(f"aggregate(coalesce(found, array()), {start}, (s, d) -> {choice})")))
    return settled.select(*[c for c in plan.columns if c not in ("aim", "room", "multiplier")],
                          "settled.aim", "settled.room", "settled.large")


def with_rates(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Join measured documents with their source's plan; add whole copies and the place of the draw for one more."""
    return (same_source(documents.withColumn("size", F.col("measured.size")), plan)
            .withColumn("rate", F.expr(RATE)).withColumn("whole", F.floor("rate"))
            .withColumn("odds", F.expr("(pmod(measured.draw, 1048576) + 0.5D) / 1048576 / nullif(rate - whole, 0)"))
            .withColumn("cut", F.floor(F.expr(f"{CUTS} * odds / (1 + odds)"))))


def round_rates(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to each source its last cut (those up to it get one more copy) and a few extra documents.

    Large documents are settled and stay out.  The cut is the last at which the words stay within the aim.  What is still
    missing goes to documents beyond the cut: the largest that fit, one after the
    other, and at last the one whose size comes nearest.
    """
    rated = with_rates(documents, plan).where(f"not {LARGE}")
    by_cut = rated.groupBy("source", "cut").agg(F.sum(F.col("whole") * F.col("size")).alias("sure"),
                                                F.sum("size").alias("words"), F.first("aim").alias("aim"))
    # At most CUTS + 1 rows of a source meet in its window.
    running = (by_cut.withColumn("missing", F.expr("aim - sum(sure) over (partition by source)"))
               .withColumn("left", F.expr("missing - sum(if(cut is null, 0, words)) over "
                                          "(partition by source order by cut nulls first)")))
    cuts = running.groupBy("source").agg(
        F.expr("coalesce(max(if(left >= 0, cut, null)), -1) as last_cut"),
        F.expr("coalesce(min(if(left >= 0, left, null)), first(missing)) as missing"))
    plan = stored(same_source(plan, cuts, "left").withColumn("extras", F.expr("array(cast(null as bigint))")), "mixing-plan")
    for fits in ["size <= missing"] * (EXTRAS - 1) + ["abs(missing - size) < missing"]:
        found = (with_rates(documents, plan).where(f"not {LARGE}").where("cut > last_cut and size > 0")
                 .where(fits).where(~F.expr("coalesce(array_contains(extras, measured.draw), false)"))
                 .groupBy("source").agg(F.expr("min_by(struct(size, measured.draw as draw), "
                                               "struct(abs(missing - size), measured.draw)) as found")))
        plan = stored(same_source(plan, found, "left")
                      .withColumn("missing", F.expr("missing - coalesce(found.size, 0)"))
                      .withColumn("extras", F.expr("array_append(extras, found.draw)")).drop("found"), "mixing-plan")
    return plan


def plan_copies(documents: DataFrame, counts: DataFrame, targets: DataFrame) -> DataFrame:
    """What decides on copies, for sources with source_size, mean_size and target."""
    first = find_multipliers(counts, targets.selectExpr("*", "target as aim", "source_size as room"))
    rest = stored(settle_large(documents, first), "settled-sources")
    small = same_source(counts, rest.select("source", "source_size")).where(f"not {LARGE}").select(counts.columns)
    return round_rates(documents, find_multipliers(small, rest))


def mixing_plan(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5) -> DataFrame:
    """One row per source of measured documents: source_size, target and what decides on copies."""
    counts = stored(documents.groupBy("source", F.col("measured.size").alias("size")).agg(F.count("*").alias("n")), "sizes")
    sources = counts.groupBy("source").agg(F.expr("sum(n * size) as source_size"),
                                           F.expr("greatest(sum(n * size) / sum(n), 1e-9D) as mean_size"))
    return plan_copies(documents, counts, source_targets(sources, weights, budget))


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the column copies (0 to MOST), size, source_size and target to measured documents."""
    one_more = F.expr("coalesce(cut <= last_cut, false) or coalesce(array_contains(extras, measured.draw) and cut > last_cut, false)")
    settled = F.expr("size(filter(large, d -> d = measured.draw))")
    copies = F.when(F.expr(LARGE), settled).otherwise(F.col("whole") + one_more.cast("int"))
    rated = with_rates(documents, plan).withColumn("copies", copies.cast("int"))
    return rated.select(*documents.columns, "size", "source_size", "target", "copies")


def mix(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5) -> DataFrame:
    """How often the mix takes each document (doc_id, text, source).

    Returns doc_id, size (words; null text: 0), source_size, target (of the
    source), copies and taken (words, repeats counted), one row per input row.  Null is
    a source of its own.  Rows that repeat id and text draw alike and are taken
    alike.  A source without words has the target 0.  Reruns agree.
    """
    sizes = stored(measured(documents.select("doc_id", "text", "source")).drop("text"), "document-sizes")
    return with_copies(sizes, mixing_plan(sizes, weights, budget)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of documents."""
    sized = measured(documents.select("doc_id", "text", "source", F.struct("*").alias("document")))
    plan = mixing_plan(stored(sized.select("source", "measured"), "document-sizes"), weights, budget)
    return (with_copies(sized.select("source", "measured", "document"), plan).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix(read_table(spark, data_dir, "documents"))
