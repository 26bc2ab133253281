"""Allowing or blocking URLs: by rule where one fits, and otherwise by gradient-boosted trees.

The trees see only how a URL is written: lengths, depth, digits, entropy and parameters, and how
often labelled URLs with the same suffixes were blocked. Features are built-in expressions and the
model is MLlib's, so no URL passes through Python.

URLs of any length are read whole. Repeated rows and null ids are judged like any others, no rows
give no rows, and other columns pass through unless a result takes their name.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.llm.frames import ascii_lower, broadcast_if_small
from backboard.operators.joins import skew_safe_join
from backboard.session import stage

ALLOW, BLOCK = "allow", "block"
NUM_FOLDS = 5
PRIOR_WEIGHT = 10
EXAMPLES_PER_TASK = 25_000

_SUFFIXES = ("top_level", "domain", "extension")


class Rule(NamedTuple):
    """A verdict for the URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The trees, None if there were no labels, and the label counts per suffix that their features need."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest fitting ``rule`` with its ``verdict``, if any.

    The host follows the first ``://``, with A to Z lower-cased. A URL that is null or lacks that
    has an empty host and path. Of equally long rules the first wins.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.col("host")
    path = F.col("path")
    parts = "://([^/?#]*)([^?#]*)"
    split = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, parts, 1)),
            "path": F.regexp_extract(url, parts, 2),
        }
    )
    name = verdict = F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        name = name.when(fits, rule.host + rule.path)
        verdict = verdict.when(fits, rule.verdict)
    return split.withColumns({"rule": name, "verdict": verdict})


def weak_labels(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = ()
) -> DataFrame:
    """Labels ``(url, blocked)`` for a crawl without reviewed ones: blocked by a rule or a spam word in the host.

    All other URLs are presumed fine. Leaving them out would make every domain that no rule allows look like spam.
    """
    spam = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_words)).cast("array<string>")
    )
    blocked = spam | F.col("verdict").eqNullSafe(BLOCK)
    return apply_rules(pages.select("url"), rules).select(
        "url", blocked.alias("blocked")
    )


def train_url_model(
    labelled: DataFrame, max_examples: int = 200_000, trees: int = 20, depth: int = 4
) -> UrlModel:
    """Learn from ``url`` and the boolean ``blocked``. Rows with a null are skipped, and repeats count once.

    Suffix statistics cover all labels. The trees are fitted on at most ``max_examples`` of them,
    drawn by hash. An example's statistics leave out its own fold, or they would give its label away.
    """
    examples = (
        labelled.select("url", F.col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    examples = _with_suffixes(apply_rules(examples, ())).withColumn(
        "draw", F.xxhash64("url")
    )
    examples = stage(
        examples.withColumn("fold", F.pmod("draw", F.lit(NUM_FOLDS)).cast("int"))
    )
    [(count, block_rate)] = examples.agg(F.count("*"), F.avg("label")).collect()

    def by_fold(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") != fold))
                for fold in range(NUM_FOLDS + 1)
            )
        )

    suffixes = stage(
        examples.unpivot(["fold", "label"], list(_SUFFIXES), "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(
            by_fold(F.lit(True)).alias("seen"),
            by_fold(F.col("label") == 1).alias("blocked"),
        )
    )
    untrained = UrlModel(None, suffixes, block_rate or 0.0)
    if not count:
        return untrained

    drawn = examples.filter(
        F.shiftrightunsigned("draw", 1) < (2 * max_examples + 32) / count * 2.0**63
    )
    sample = _with_features(
        drawn.orderBy("draw", "label").limit(max_examples), untrained, F.col("fold")
    )
    sample = stage(sample.select("draw", "label", "features"))
    tasks = min(count, max_examples) // EXAMPLES_PER_TASK + 1
    learner = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=0
    )
    return UrlModel(
        learner.fit(sample.coalesce(tasks).sortWithinPartitions("draw", "label")),
        suffixes,
        block_rate,
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add what :func:`apply_rules` adds, and the trees' ``block_probability``.

    Where no rule fits, ``verdict`` is block above ``threshold``. Every row is judged on its own, a
    null URL like an empty one. A model without labels gives probability 0, and so allows.
    """
    added = ["host", "path", "rule", "verdict", "block_probability"]
    rows = apply_rules(
        pages.drop(*added).select(F.struct("*").alias("page"), "url"), rules
    )
    if model.trees is None:
        rows = rows.withColumn("block_probability", F.lit(0.0))
    else:
        scored = model.trees.transform(
            _with_features(_with_suffixes(rows), model, F.lit(NUM_FOLDS))
        )
        rows = scored.withColumn(
            "block_probability", vector_to_array(F.col("probability"))[1]
        )
    learned = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return rows.withColumn("verdict", F.coalesce("verdict", learned)).select(
        "page.*", *added
    )


def lexical_features() -> dict[str, Column]:
    """The features that need only ``url``, ``host`` and ``path``. None is ever null."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count(host, r"[^.]+"),
        "path_depth": count(path, "[^/]+"),
        "parameters": count(query, "[^&]+"),
        "host_hyphens": count(host, "-"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": count(host, "[0-9]") / F.greatest(F.length(host), F.lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def _entropy(text: Column) -> Column:
    """Bits per character. As the argument of a lambda, the text is worked out once instead of once per character."""

    def bits(known: Column) -> Column:
        def add(total: Column, character: Column) -> Column:
            share = 1 - F.length(F.replace(known, character)) / F.length(known)
            return total - share * F.log2(share)

        return F.aggregate(
            F.array_remove(F.array_distinct(F.split(known, "")), ""), F.lit(0.0), add
        )

    return F.transform(F.array(text), bits)[0]


def _with_suffixes(rows: DataFrame) -> DataFrame:
    """Add hashes of the host's last label, of its last two, and of the path's file extension."""
    extension = F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)
    suffixes = (
        F.substring_index("host", ".", -1),
        F.substring_index("host", ".", -2),
        ascii_lower(extension),
    )
    return rows.withColumns(
        {kind: F.xxhash64(suffix) for kind, suffix in zip(_SUFFIXES, suffixes)}
    )


def _with_features(rows: DataFrame, model: UrlModel, left_out: Column) -> DataFrame:
    """Add the vector ``features``, with the suffix statistics of all folds but ``left_out``."""
    features = list(lexical_features().values())
    statistics = broadcast_if_small(model.suffixes, 16 * (NUM_FOLDS + 4))
    for kind in _SUFFIXES:
        counts = (
            statistics.filter(F.col("kind") == kind)
            .drop("kind")
            .toDF(kind, f"{kind}_seen", f"{kind}_blocked")
        )
        rows = skew_safe_join(rows, counts, [kind], "left")
        seen, blocked = (
            F.zeroifnull(F.get(name, left_out)) for name in counts.columns[1:]
        )
        features.append(
            (blocked + PRIOR_WEIGHT * model.block_rate) / (seen + PRIOR_WEIGHT)
        )
        features.append(F.floor(F.log2(seen + 1)))
    return rows.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )
