"""Quality rules whose cutoffs come from the corpus itself.

Every document is measured: length, characters that are symbols, repeated
lines and repeated passages. Documents that fail the fixed minimum rules go.
For the others, each language and source gets its own cutoffs from mergeable
quantile sketches, because what is normal differs between them: a measure far
outside the usual range of its group is a failure. A group that is mostly junk
would call junk usual, so no cutoff lies far beyond what is usual for the sources
of its language, or of the corpus, where large sources weigh no more than others.

All of it runs in DataFrame functions. Measures are taken in one pass and
kept, sketches are merged from group to language to corpus, and the verdicts
are a join with the small table of cutoffs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stage, text_of

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED = 0.5

#: Measures with a cutoff: the least distance between the middle of a group and
#: its cutoff, so that a group of equal documents doesn't reject a small change.
LEAST_ROOM = {
    "symbol_share": 0.05,
    "mark_share": 0.15,
    "upper_share": 0.25,
    "dup_line_share": 0.3,
    "repeat_share": 0.45,
    "word_length": 4.0,
}
#: Cutoffs lie this many times the distance from the middle to the lower tenth
#: (for measures that only matter when high) above the middle.
REACH = 4.0
#: With so many documents, a group's own cutoff counts as much as its language's, and a
#: language's as much as the corpus's. With more it counts for more.
MIN_GROUP = 200
#: A group's cutoff may lie this many times as far from the middle of all sources
#: as their common cutoff does.
SLACK = 2.0
#: Quantiles that stand for a group among all sources; groups with fewer than
#: MIN_GROUP documents have fewer.
POINTS = 20
#: Measures that depend on the script are only compared within a language.
BY_LANGUAGE = frozenset(["word_length"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated(words: Column) -> Column:
    """How many words lie in a run of three words that occurs twice or more."""

    def positions(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _once(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | ((i > 0) & (x["h"] == F.get(s, i - 1)["h"])),
            ),
        )

    def covered(found: Column) -> Column:
        spread = F.transform(found, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
        return F.size(F.array_distinct(F.flatten(spread)))

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(positions(runs)))

    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return _once(runs, count)


def _from_words(words: Column) -> Column:
    joined = F.array_join(words, "")
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(joined).cast("long").alias("word_chars"),
        _repeated(words).cast("long").alias("n_repeat_words"),
    )


def _from_lines(lines: Column) -> Column:
    return F.struct(
        F.size(lines).alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )


def _length_without(pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text_of(), pattern, "")).cast("long")


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def measure(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``row``, a struct of its columns (or those that
    ``carry`` names), its ``lang`` and ``source``, and its measures."""
    columns = docs.columns if carry is None else carry
    split_lines = F.split(text_of(), "\n")
    counted = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in columns)).alias("row"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        _once(F.array_remove(F.split(text_of(), SPACE), ""), _from_words).alias("w"),
        _length_without(r"[^#*$%&|<>]+").alias("n_symbols"),
        _length_without(r"[^!?=+~^_@/\\]+").alias("marks"),
        _length_without(r"[^\p{Lu}]+").alias("upper"),
        _once(F.filter(split_lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")), _from_lines).alias("lines"),
    ).select(
        "row",
        "lang",
        "source",
        "w.*",
        "lines.*",
        F.greatest(F.col("lines.n_dup_lines") - 1, F.lit(0)).alias("further_dup_lines"),  # one is no pattern
        "n_symbols",
        "marks",
        "upper",
    )
    return counted.select(
        "row",
        "lang",
        "source",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _share("n_symbols", "word_chars").alias("symbol_share"),
        _share("marks", "word_chars").alias("mark_share"),
        _share("upper", "word_chars").alias("upper_share"),
        _share("further_dup_lines", "n_lines").alias("dup_line_share"),
        _share("n_repeat_words", "n_words").alias("repeat_share"),
        _share("word_chars", "n_words").alias("word_length"),
        ((F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))).alias(
            "base_failed"
        ),
    )


def _room(name: str, middle: Column, low: Column) -> Column:
    return F.greatest(F.lit(LEAST_ROOM[name]), REACH * (middle - low))


def _bounds(groups: DataFrame, by: list[str]) -> DataFrame:
    """The highest cutoff that groups may have, per value of ``by``.

    Every group is there with a few of its quantiles, so a source with very many
    documents can't set the bound. There is none where one group makes up half.
    """
    names = list(LEAST_ROOM)
    ranks = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    share = F.least(F.lit(POINTS), F.ceil(F.col("n") * POINTS / MIN_GROUP)).cast("int")
    points = groups.select(
        *by, share.alias("share"), *(F.kll_sketch_get_quantile_double(m, ranks).alias(m) for m in names)
    ).select("*", F.explode(F.sequence(F.lit(0), F.col("share") - 1)).alias("i"))
    place = F.floor((F.col("i") + 0.5) * POINTS / F.col("share")).cast("int")
    usual = points.select(*by, "share", *(F.get(m, place).alias(m) for m in names)).groupBy(*by).agg(
        (F.max("share") * 2 < F.count("*")).alias("fair"),
        *(F.percentile_approx(m, [0.5, 0.1], 10000).alias(m) for m in names),
    )

    def bound(name: str) -> Column:
        middle = F.col(name)[0]
        return F.when(F.col("fair"), middle + SLACK * _room(name, middle, F.col(name)[1]))

    return usual.select(*by, *(bound(m).alias(m) for m in names))


def cutoffs(measured: DataFrame) -> DataFrame:
    """The highest usual value of every measure, per language and source.

    Quantile sketches are taken per group and merged into those of the
    language and of the corpus, whose cutoffs count for more the smaller a
    group is. All are held to the bounds of their language, or else of the corpus.
    Documents that fail the minimum rules don't shape the cutoffs.
    """
    names = list(LEAST_ROOM)
    everything = F.lit("").alias("corpus")
    groups = stage(
        measured.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in names)),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in names)]
    languages = groups.groupBy("lang").agg(*merged).alias("l")
    corpus = groups.groupBy(everything).agg(*merged).alias("c")
    g = groups.select("*", everything).alias("g")
    language_bounds = _bounds(groups, ["lang"]).alias("lb")
    corpus_bounds = _bounds(groups.select("*", everything), ["corpus"]).alias("cb")
    joined = (
        g.join(languages, F.col("g.lang").eqNullSafe(F.col("l.lang")))
        .join(language_bounds, F.col("g.lang").eqNullSafe(F.col("lb.lang")))
        .join(corpus, "corpus")
        .join(corpus_bounds, "corpus")
    )

    def cutoff(name: str) -> Column:
        def usual(of: str) -> Column:
            middle, low = (F.kll_sketch_get_quantile_double(f"{of}.{name}", F.lit(q)) for q in (0.5, 0.1))
            return middle + _room(name, middle, low)

        def blend(of: str, wider: Column) -> Column:
            return wider + (usual(of) - wider) * F.col(f"{of}.n") / (F.col(f"{of}.n") + MIN_GROUP)

        bound = F.col(f"lb.{name}")
        if name not in BY_LANGUAGE:
            bound = F.coalesce(bound, F.col(f"cb.{name}"))
        return F.least(blend("g", blend("l", usual("c"))), bound)  # a missing bound doesn't count

    return stage(
        joined.select(F.col("g.lang"), F.col("g.source"), *(cutoff(m).alias(f"max_{m}") for m in names)),
        "quality-cutoffs",
    )


def judge(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Judge every document by the rules.

    Returns ``row`` (a struct of the document's columns, or those that
    ``carry`` names), the measures, ``base_failed`` and ``kept``.

    A missing text counts as empty and fails for its length. Missing languages
    and sources form groups of their own. Repeated rows are judged alike, and
    other columns of the documents pass through whatever their names.
    """
    measured = stage(measure(docs, carry), "quality-measures")
    limits = cutoffs(measured)
    m, c = measured.alias("m"), limits.alias("c")
    usual = F.lit(True)
    for name in LEAST_ROOM:
        usual = usual & (F.col(f"m.{name}") <= F.coalesce(F.col(f"c.max_{name}"), F.lit(float("inf"))))
    same = F.col("m.lang").eqNullSafe(F.col("c.lang")) & F.col("m.source").eqNullSafe(F.col("c.source"))
    return m.join(c, same, "left").select("m.*", (~F.col("m.base_failed") & usual).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return judge(docs).where("kept").select("row.*")
