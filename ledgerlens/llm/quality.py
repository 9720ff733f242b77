"""Quality rules: outliers among the text statistics of a document's language and source.

Everything here is built-in Spark SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import kept, without_keys

# The transformed statistics whose joint spread is estimated, each with the least spread assumed for it.
# Most clean texts have no signs or repetition at all, so without it the slightest trace would be an outlier.
FEATURES = {
    "word_length": (lambda: F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))), 0.0575),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.greatest("n_words", F.lit(1))), 0.115),
    "repeated_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.greatest("n_words", F.lit(1))), 0.0575),
    "repeated_words": (lambda: F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))), 0.115),
}

# Share of a group's documents that the covariance is fitted to: just over half, so that almost as many may be outliers.
# And the share of regular documents that may be rejected.
CORE_SHARE = 0.55
REJECTED_SHARE = 1e-6

# As many documents of its language are added in effect to those of a source, so small sources lean on their language.
# The spread within a language leans on that of all languages alike, its centre doesn't: words differ in length.
PRIOR_DOCUMENTS = 50

# Distances are counted in bins, this many to each doubling.
BINS = 64

# Estimates of up to this many groups, some 30 MB, are broadcast.
BROADCAST_GROUPS = 100_000

# Refinements of each estimate. A fixed number, so the work per document is the same for any corpus.
STEPS = 6


def chi_square(x: float, freedom: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, freedom) < share else (low, middle)
    return low


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in runs of three that the text has twice or more.

    Only texts in which a run's hash comes again are looked at closely: each run becomes one number, its hash above
    its position. After sorting, equal runs are neighbours; their words are compared too, since hashes may collide.
    """
    df = df.withColumn("runs", F.when(F.size("words") > 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))))
    df = df.withColumn("bits", F.length(F.bin(F.size("words").cast("long"))))
    df = df.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform(
        "runs", lambda run, i: F.call_function("shiftleft", run, F.col("bits")).bitwiseOR(i.cast("long"))))))
    place = lambda run: run.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).cast("int")

    def same(a: Column, b: Column) -> Column:
        equal_hash = F.call_function("shiftright", a.bitwiseXOR(b), F.col("bits")) == 0
        words = [F.get("words", place(a) + k) == F.get("words", place(b) + k) for k in range(3)]
        return F.coalesce(reduce(Column.__and__, words, equal_hash), F.lit(False))

    again = F.filter("runs", lambda run, i: same(run, F.get("runs", i + 1)) | same(run, F.get("runs", i - 1)))
    df = df.withColumn("again", F.sort_array(F.transform(again, place)))
    covered = F.aggregate("again", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")), lambda acc, at: F.struct(
        at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")), lambda acc: acc["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("bits", "runs", "again")


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs as struct `row` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are split at ASCII white space. A null text has no words, symbols or lines.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    df = docs.select(F.struct("*").alias("row"), text.alias("text"))
    trimmed = F.btrim("text", F.lit(" \t\n\v\f\r"))
    df = df.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+")))
    df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")))
    df = df.select("row", "words", F.size("words").cast("long").alias("n_words"),
                   F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                   F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    return _repeated_words(df).drop("words")


def _per_group(df: DataFrame, name: str) -> DataFrame:
    """df, which has a row per group, written and broadcast to joins if its rows are few enough.

    Left to estimates of its size, Spark may deal the points by group instead, a large one to a single task.
    """
    table = kept(df, name)
    return F.broadcast(table) if table.count() <= BROADCAST_GROUPS else table


def _names(letter: str) -> list[str]:
    """Columns of a centre (m) or of the lower triangle of a covariance (c)."""
    size = range(len(FEATURES))
    return [f"m{i}" for i in size] if letter == "m" else [f"c{i}{j}" for i in size for j in range(i + 1)]


def _factored(df: DataFrame) -> DataFrame:
    """Add the lower triangle l00.. of the covariance's Cholesky factor, and the log determinant."""
    floors, size = [floor for _, floor in FEATURES.values()], range(len(FEATURES))
    for j in size:
        inner = lambda i, j=j: reduce(Column.__add__, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.lit(0.0))
        df = df.withColumn(f"l{j}{j}", F.sqrt(F.greatest(F.col(f"c{j}{j}") - inner(j), F.lit(0.0)) + floors[j] ** 2))
        for i in range(j + 1, len(FEATURES)):
            df = df.withColumn(f"l{i}{j}", (F.col(f"c{i}{j}") - inner(i)) / F.col(f"l{j}{j}"))
    return df.withColumn("determinant", reduce(Column.__add__, [2 * F.log(f"l{i}{i}") for i in size]))


def _estimates(core: DataFrame, keys: list[str]) -> DataFrame:
    """Per group its size n, the centre m0.., the covariance c00.. and what _factored adds."""
    names = [*FEATURES]
    # The core's covariance is smaller than that of all regular points by a known factor.
    factor = CORE_SHARE / chi_square(chi_square_quantile(CORE_SHARE, len(names)), len(names) + 2)
    return _factored(core.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.avg(name).alias(m) for name, m in zip(names, _names("m"))],
        *[(factor * F.covar_pop(names[int(c[1])], names[int(c[2])])).alias(c) for c in _names("c")]))


def _distance(df: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance, by substitution in the Cholesky factor."""
    for i, name in enumerate(FEATURES):
        before = reduce(Column.__add__, [F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)], F.lit(0.0))
        df = df.withColumn(f"y{i}", (F.col(name) - F.col(f"m{i}") - before) / F.col(f"l{i}{i}"))
    return df.withColumn("distance", reduce(Column.__add__, [F.col(f"y{i}") ** 2 for i in range(len(FEATURES))]))


def _core(measured: DataFrame, keys: list[str]) -> DataFrame:
    """The CORE_SHARE of each group with the smallest distances.

    Distances are counted in bins, and these counts combine before they are shuffled, so a large group meets in no
    task. The limits are written first: their size is known, and points need not be shuffled by group to meet them.
    """
    measured = measured.withColumn("bin", F.ceil(BINS * F.log2(F.greatest("distance", F.lit(1e-9)))))
    group = Window.partitionBy(*keys)
    counts = measured.groupBy(*keys, "bin").agg(F.count("*").alias("n")).select(
        *keys, "bin", F.sum("n").over(group.orderBy("bin")).alias("so_far"), F.sum("n").over(group).alias("total"))
    limit = counts.where(F.col("so_far") >= CORE_SHARE * F.col("total")).groupBy(*keys).agg(F.min("bin").alias("limit"))
    return measured.join(_per_group(limit, "limits"), keys).where("bin <= limit")


def least_determinant_estimates(points: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per group of points (group, features).

    Two starts take the points nearest to the medians, by all features together and by the worst one. Each step
    fits centre and covariance to the nearest CORE_SHARE of a group and measures anew, which never raises
    the determinant. After two steps the start with the smaller one goes on for STEPS more.
    """
    names = [*FEATURES]
    medians = points.groupBy("group").agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"mid_{c}") for c in names])
    off = points.join(_per_group(medians, "medians"), "group")
    spread = off.groupBy("group").agg(*[F.percentile_approx(F.abs(F.col(c) - F.col(f"mid_{c}")), 0.5, 1000).alias(f"mad_{c}") for c in names])
    scaled = [F.abs(F.col(c) - F.col(f"mid_{c}")) / (1.4826 * F.col(f"mad_{c}") + floor) for c, (_, floor) in FEATURES.items()]
    starts = F.array(reduce(Column.__add__, [x * x for x in scaled]), F.greatest(*scaled))
    first = off.join(_per_group(spread, "spreads"), "group").select("group", *names, F.posexplode(starts).alias("start", "distance"))
    both = ["group", "start"]
    found = _per_group(_estimates(_core(first, both), both), "estimates")
    found = _per_group(_estimates(_core(_distance(points.join(found, "group")), both), both), "estimates")
    best = found.groupBy("group").agg(F.min_by("start", "determinant").alias("start"))
    found = _per_group(found.join(best, both).drop("start"), "estimates")
    for _ in range(STEPS):
        found = _per_group(_estimates(_core(_distance(points.join(found, "group")), ["group"]), ["group"]), "estimates")
    return found


def leaning_estimates(found: DataFrame) -> tuple[DataFrame, int]:
    """Estimates per source from those of groups [language, source] and [language], and the number of documents behind them all.

    Each estimate is drawn towards that of the larger group, the less the more documents it has.
    """
    drawn = lambda name, to: ((F.col("n") * F.col(name) + PRIOR_DOCUMENTS * to) / (F.col("n") + PRIOR_DOCUMENTS)).alias(name)
    languages = found.where(F.size("group") == 1)
    every = languages.agg(F.sum("n").alias("n"), *[(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(c) for c in _names("c")]).first()
    of_language = languages.select(F.col("group")[0].alias("lang"), *[F.col(m).alias(f"{m}_lang") for m in _names("m")],
                                   *[drawn(c, F.lit(every[c])).alias(f"{c}_lang") for c in _names("c")])
    sources = found.where(F.size("group") == 2).withColumn("lang", F.col("group")[0]).join(of_language, "lang")
    return _factored(sources.select("lang", F.col("group")[1].alias("source"), *[
        drawn(x, F.col(f"{x}_lang")) for x in _names("m") + _names("c")])), every["n"] or 0


def chance_of(distance: Column, documents: int) -> Column:
    """Chance that a regular text is at least this far off, if centre and covariance come from so many documents.

    This is the tail of the F distribution, with an even number of features; for many documents, that of chi-square.
    """
    half, rest = len(FEATURES) // 2, (documents - len(FEATURES)) / 2
    z = distance * (documents / (documents**2 - 1))
    terms = [math.prod((rest + i) / (i + 1) for i in range(k)) * (z / (1 + z)) ** k for k in range(half)]
    return F.exp(-rest * F.log1p(z)) * reduce(Column.__add__, terms)


def quality_verdicts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """(id, version, lang, source, the five statistics, base_failed, distance, kept) per row of docs.

    base_failed: fewer than 50 words, or over half of them in repeated runs of three. The others are measured against
    the robust centre and covariance of their language and source, and rejected if regular texts are that far off
    with a chance below REJECTED_SHARE. Null languages and sources count as empty ones. The fewer documents a source
    has, the more its estimates lean on its language. Corpora of a few documents tell too little: theirs are kept.
    Repeated rows are judged alike. version is a hash of the text.
    """
    df = with_statistics(docs, text_col)
    name = lambda c: F.coalesce(F.col("row")[c].cast("string"), F.lit(""))
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    df = kept(df.select(F.col("row")[id_col].alias("id"), F.hash(F.col("row")[text_col]).alias("version"), name(lang_col).alias("lang"),
                        name(source_col).alias("source"), *statistics, failed.alias("base_failed")), "statistics")
    features = [make().alias(c) for c, (make, _) in FEATURES.items()]
    groups = F.explode(F.array(F.array("lang", "source"), F.array("lang"))).alias("group")
    points = kept(df.where("not base_failed").select(groups, *features), "points")
    estimates, documents = leaning_estimates(least_determinant_estimates(points))
    measured = _distance(df.select("*", *features).join(_per_group(estimates, "source-estimates"), ["lang", "source"], "left"))
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    regular = F.lit(True)
    if documents > len(FEATURES):
        regular = F.coalesce(chance_of(distance, documents) >= REJECTED_SHARE, regular)
    return measured.select(*df.columns, distance.alias("distance"), (~F.col("base_failed") & regular).alias("kept"))


def keep_regular(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 source_col: str = "source") -> DataFrame:
    """The rows of docs that quality_verdicts keeps, with all their columns. Only texts that may be rejected are shuffled."""
    verdicts = quality_verdicts(docs, id_col=id_col, text_col=text_col, lang_col=lang_col, source_col=source_col)
    key = lambda id_, version, lang, source: F.to_json(F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in (id_, version, lang, source)]))
    rejected = verdicts.where("not kept").select(key(F.col("id"), F.col("version"), F.col("lang"), F.col("source")).alias("key")).distinct()
    return without_keys(docs, key(docs[id_col], F.hash(docs[text_col]), docs[lang_col], docs[source_col]), kept(rejected, "rejected"))
